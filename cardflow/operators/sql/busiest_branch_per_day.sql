WITH {curated},
counts AS (
    SELECT c.TIMEID, c.BRANCH_CODE, count(*) AS N
    FROM credit c JOIN branch b ON c.BRANCH_CODE = b.BRANCH_CODE
    WHERE c.TIMEID IS NOT NULL
    GROUP BY c.TIMEID, c.BRANCH_CODE
),
day_max AS (SELECT TIMEID, max(N) AS MAX_N FROM counts GROUP BY TIMEID)
SELECT min(c.BRANCH_CODE) AS BRANCH_CODE, c.TIMEID AS TRANSACTION_DATE, max(c.N) AS NUM_TRANSACTIONS
FROM counts c JOIN day_max d ON c.TIMEID = d.TIMEID AND c.N = d.MAX_N
GROUP BY c.TIMEID
