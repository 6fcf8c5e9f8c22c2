WITH {curated},
counts AS (
    SELECT b.BRANCH_STATE, c.TRANSACTION_TYPE, count(*) AS TOTAL_COUNT
    FROM credit c JOIN branch b ON c.BRANCH_CODE = b.BRANCH_CODE
    WHERE b.BRANCH_STATE IS NOT NULL
    GROUP BY b.BRANCH_STATE, c.TRANSACTION_TYPE
),
totals AS (SELECT BRANCH_STATE, sum(TOTAL_COUNT) AS S FROM counts GROUP BY BRANCH_STATE)
SELECT c.BRANCH_STATE, c.TRANSACTION_TYPE, c.TOTAL_COUNT,
       CAST((2 * c.TOTAL_COUNT * 100 * 10000 + t.S) // (2 * t.S) AS DOUBLE) / 10000.0 AS SHARE_PERCENTAGE
FROM counts c JOIN totals t ON c.BRANCH_STATE = t.BRANCH_STATE
