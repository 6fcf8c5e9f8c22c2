WITH {curated},
inc AS (
    SELECT TRANSACTION_ID, CAST(sum(INCREMENT) AS DECIMAL(20, 0)) AS S, count(*) = count(INCREMENT) AS ALL_PRESENT
    FROM value_adjustments WHERE TRANSACTION_ID IS NOT NULL
    GROUP BY TRANSACTION_ID
)
SELECT c.TRANSACTION_ID, c.CREDIT_CARD_NO, c.CUST_SSN, c.BRANCH_CODE, c.TRANSACTION_TYPE,
       CASE WHEN i.TRANSACTION_ID IS NULL THEN c.TRANSACTION_VALUE
            WHEN i.ALL_PRESENT THEN CAST(CAST(c.TRANSACTION_VALUE AS DECIMAL(24, 2)) + i.S AS DOUBLE)
       END AS TRANSACTION_VALUE,
       c.TIMEID, c.RECEIVED_AT
FROM credit c LEFT JOIN inc i ON c.TRANSACTION_ID = i.TRANSACTION_ID
