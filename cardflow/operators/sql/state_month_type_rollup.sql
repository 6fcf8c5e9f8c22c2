WITH {curated},
pairs AS (
    SELECT b.BRANCH_STATE, substr(c.TIMEID, 5, 2) AS MONTH, c.TRANSACTION_TYPE, c.TRANSACTION_VALUE
    FROM credit c JOIN branch b ON c.BRANCH_CODE = b.BRANCH_CODE
)
SELECT CAST(0 AS INTEGER) AS LEVEL, BRANCH_STATE, MONTH, TRANSACTION_TYPE, count(*) AS TXN_COUNT, CAST(round(sum(CAST(TRANSACTION_VALUE AS DECIMAL(24, 6))), 2) AS DOUBLE) AS TOTAL_VALUE
FROM pairs GROUP BY BRANCH_STATE, MONTH, TRANSACTION_TYPE
UNION ALL
SELECT 1, BRANCH_STATE, MONTH, NULL, count(*), CAST(round(sum(CAST(TRANSACTION_VALUE AS DECIMAL(24, 6))), 2) AS DOUBLE) FROM pairs GROUP BY BRANCH_STATE, MONTH
UNION ALL
SELECT 2, BRANCH_STATE, NULL, NULL, count(*), CAST(round(sum(CAST(TRANSACTION_VALUE AS DECIMAL(24, 6))), 2) AS DOUBLE) FROM pairs GROUP BY BRANCH_STATE
UNION ALL
SELECT 3, NULL, NULL, NULL, count(*), CAST(round(sum(CAST(TRANSACTION_VALUE AS DECIMAL(24, 6))), 2) AS DOUBLE) FROM pairs
