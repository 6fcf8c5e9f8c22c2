WITH {curated},
latest AS (
    SELECT TRANSACTION_ID, CREDIT_CARD_NO, CUST_SSN, BRANCH_CODE, TRANSACTION_TYPE, TRANSACTION_VALUE, TIMEID, RECEIVED_AT
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY TRANSACTION_ID
            ORDER BY RECEIVED_AT DESC NULLS LAST, CREDIT_CARD_NO ASC NULLS FIRST, CUST_SSN ASC NULLS FIRST,
                     BRANCH_CODE ASC NULLS FIRST, TRANSACTION_TYPE ASC NULLS FIRST, TRANSACTION_VALUE ASC NULLS FIRST,
                     TIMEID ASC NULLS FIRST) AS rn
        FROM credit
    ) WHERE rn = 1
)
SELECT min(TRANSACTION_ID) AS FIRST_TRANSACTION_ID, CREDIT_CARD_NO, BRANCH_CODE, TIMEID, TRANSACTION_VALUE,
       list(TRANSACTION_ID ORDER BY TRANSACTION_ID) AS TRANSACTION_IDS,
       CAST(round(CAST(TRANSACTION_VALUE AS DECIMAL(20, 6)) * (count(*) - 1), 2) AS DOUBLE) AS EXCESS_VALUE
FROM latest
WHERE TRANSACTION_VALUE > 0 AND BRANCH_CODE IS NOT NULL AND TIMEID IS NOT NULL
GROUP BY CREDIT_CARD_NO, BRANCH_CODE, TIMEID, TRANSACTION_VALUE
HAVING count(*) > 1
