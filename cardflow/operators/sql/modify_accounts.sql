WITH {curated},
latest AS (
    SELECT SSN, CUST_EMAIL, CUST_PHONE FROM (
        SELECT *, row_number() OVER (PARTITION BY SSN ORDER BY REQUEST_ID DESC) AS rn
        FROM account_edits WHERE SSN IS NOT NULL
    ) WHERE rn = 1
)
SELECT c.CREDIT_CARD_NO, c.CUST_CITY, c.CUST_COUNTRY,
       CASE WHEN l.SSN IS NOT NULL THEN l.CUST_EMAIL ELSE c.CUST_EMAIL END AS CUST_EMAIL,
       CASE WHEN l.SSN IS NOT NULL THEN l.CUST_PHONE ELSE c.CUST_PHONE END AS CUST_PHONE,
       c.CUST_STATE, c.CUST_ZIP, c.FIRST_NAME, c.LAST_NAME, c.LAST_UPDATED, c.MIDDLE_NAME, c.SSN, c.FULL_STREET_ADDRESS
FROM customer c LEFT JOIN latest l ON c.SSN = l.SSN
