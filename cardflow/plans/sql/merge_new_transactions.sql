WITH {curated}, {landing},
new_rows AS (
    SELECT TRANSACTION_ID, CREDIT_CARD_NO, CUST_SSN, BRANCH_CODE, TRANSACTION_TYPE, TRANSACTION_VALUE,
           CAST(YEAR AS VARCHAR)
           || (CASE WHEN length(CAST(MONTH AS VARCHAR)) = 1 THEN '0' ELSE '' END) || CAST(MONTH AS VARCHAR)
           || (CASE WHEN length(CAST(DAY AS VARCHAR)) = 1 THEN '0' ELSE '' END) || CAST(DAY AS VARCHAR) AS TIMEID,
           CAST(NULL AS TIMESTAMPTZ) AS RECEIVED_AT, FILE_NAME, LINE_NO
    FROM credit_lines
),
best_new AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY TRANSACTION_ID ORDER BY FILE_NAME DESC, LINE_NO DESC) AS rn
        FROM new_rows WHERE TRANSACTION_ID IS NOT NULL
    ) WHERE rn = 1
),
best_old AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY TRANSACTION_ID
            ORDER BY RECEIVED_AT DESC NULLS LAST, CREDIT_CARD_NO ASC NULLS FIRST, CUST_SSN ASC NULLS FIRST,
                     BRANCH_CODE ASC NULLS FIRST, TRANSACTION_TYPE ASC NULLS FIRST, TRANSACTION_VALUE ASC NULLS FIRST,
                     TIMEID ASC NULLS FIRST) AS rn
        FROM credit WHERE TRANSACTION_ID IS NOT NULL
    ) WHERE rn = 1
)
SELECT TRANSACTION_ID, CREDIT_CARD_NO, CUST_SSN, BRANCH_CODE, TRANSACTION_TYPE, TRANSACTION_VALUE, TIMEID, RECEIVED_AT
FROM best_old o WHERE NOT EXISTS (SELECT 1 FROM best_new n WHERE n.TRANSACTION_ID = o.TRANSACTION_ID)
UNION ALL
SELECT TRANSACTION_ID, CREDIT_CARD_NO, CUST_SSN, BRANCH_CODE, TRANSACTION_TYPE, TRANSACTION_VALUE, TIMEID, RECEIVED_AT FROM best_new
UNION ALL
SELECT TRANSACTION_ID, CREDIT_CARD_NO, CUST_SSN, BRANCH_CODE, TRANSACTION_TYPE, TRANSACTION_VALUE, TIMEID, RECEIVED_AT
FROM credit WHERE TRANSACTION_ID IS NULL
UNION ALL
SELECT TRANSACTION_ID, CREDIT_CARD_NO, CUST_SSN, BRANCH_CODE, TRANSACTION_TYPE, TRANSACTION_VALUE, TIMEID, RECEIVED_AT
FROM new_rows WHERE TRANSACTION_ID IS NULL
