WITH {curated}
SELECT TRANSACTION_ID, CREDIT_CARD_NO, CUST_SSN, BRANCH_CODE, TRANSACTION_TYPE, TRANSACTION_VALUE, TIMEID, RECEIVED_AT
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY TRANSACTION_ID
        ORDER BY RECEIVED_AT DESC NULLS LAST, CREDIT_CARD_NO ASC NULLS FIRST, CUST_SSN ASC NULLS FIRST,
                 BRANCH_CODE ASC NULLS FIRST, TRANSACTION_TYPE ASC NULLS FIRST, TRANSACTION_VALUE ASC NULLS FIRST,
                 TIMEID ASC NULLS FIRST) AS rn
    FROM credit
) WHERE rn = 1
