SELECT TRANSACTION_ID, CREDIT_CARD_NO, CUST_SSN, BRANCH_CODE, TRANSACTION_TYPE, TRANSACTION_VALUE, YEAR, MONTH, DAY, RECEIVED_AT
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY TRANSACTION_ID
        ORDER BY RECEIVED_AT ASC NULLS LAST, CREDIT_CARD_NO ASC NULLS FIRST, CUST_SSN ASC NULLS FIRST,
                 BRANCH_CODE ASC NULLS FIRST, TRANSACTION_TYPE ASC NULLS FIRST, TRANSACTION_VALUE ASC NULLS FIRST,
                 YEAR ASC NULLS FIRST, MONTH ASC NULLS FIRST, DAY ASC NULLS FIRST) AS rn
    FROM card_txns
) WHERE rn = 1
