WITH {curated},
counts AS (
    SELECT substr(c.TIMEID, 5, 2) AS MONTH, c.TRANSACTION_TYPE, count(*) AS N
    FROM credit c JOIN branch b ON c.BRANCH_CODE = b.BRANCH_CODE
    GROUP BY substr(c.TIMEID, 5, 2), c.TRANSACTION_TYPE
),
maxima AS (SELECT MONTH, max(N) AS M FROM counts GROUP BY MONTH)
SELECT c.MONTH, c.TRANSACTION_TYPE, c.N AS MAX_COUNT
FROM counts c JOIN maxima m ON c.MONTH IS NOT DISTINCT FROM m.MONTH AND c.N = m.M
