-- The curated star schema, built from the raw tables the same way the
-- cleaning operators build it.  Other reference queries start with it.
credit AS (
    SELECT TRANSACTION_ID, CREDIT_CARD_NO, CUST_SSN, BRANCH_CODE, TRANSACTION_TYPE, TRANSACTION_VALUE,
           CAST(YEAR AS VARCHAR)
           || (CASE WHEN length(CAST(MONTH AS VARCHAR)) = 1 THEN '0' ELSE '' END) || CAST(MONTH AS VARCHAR)
           || (CASE WHEN length(CAST(DAY AS VARCHAR)) = 1 THEN '0' ELSE '' END) || CAST(DAY AS VARCHAR) AS TIMEID,
           RECEIVED_AT
    FROM card_txns
),
branch AS (
    SELECT BRANCH_CODE, BRANCH_NAME, BRANCH_STREET, BRANCH_CITY, BRANCH_STATE,
           COALESCE(CAST(BRANCH_ZIP AS INTEGER), 99999) AS BRANCH_ZIP,
           '(' || substr(BRANCH_PHONE, 1, 3) || ')' || substr(BRANCH_PHONE, 4, 3) || '-' || substr(BRANCH_PHONE, 7, 4) AS BRANCH_PHONE,
           LAST_UPDATED
    FROM branches
),
customer_all AS (
    SELECT CREDIT_CARD_NO, CUST_CITY, CUST_COUNTRY, CUST_EMAIL,
           '(516)' || substr(CAST(CUST_PHONE AS VARCHAR), 1, 3) || '-' || substr(CAST(CUST_PHONE AS VARCHAR), 4, 7) AS CUST_PHONE,
           CUST_STATE, CUST_ZIP, FIRST_NAME, LAST_NAME, LAST_UPDATED, MIDDLE_NAME, SSN,
           APT_NO || ' , ' || STREET_NAME AS FULL_STREET_ADDRESS
    FROM cardholders
),
customer AS (
    SELECT * FROM customer_all
    WHERE coalesce(length(CUST_PHONE), 0) <= 14 AND coalesce(length(FULL_STREET_ADDRESS), 0) <= 50
)
