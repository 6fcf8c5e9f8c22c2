WITH {curated},
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY SSN ORDER BY REQUEST_ID DESC) AS rn
        FROM customer_requests WHERE SSN IS NOT NULL
    ) WHERE rn = 1
)
SELECT CASE WHEN l.SSN IS NOT NULL THEN l.CREDIT_CARD_NO ELSE c.CREDIT_CARD_NO END AS CREDIT_CARD_NO,
       CASE WHEN l.SSN IS NOT NULL THEN l.CUST_CITY ELSE c.CUST_CITY END AS CUST_CITY,
       CASE WHEN l.SSN IS NOT NULL THEN l.CUST_COUNTRY ELSE c.CUST_COUNTRY END AS CUST_COUNTRY,
       CASE WHEN l.SSN IS NOT NULL THEN l.CUST_EMAIL ELSE c.CUST_EMAIL END AS CUST_EMAIL,
       CASE WHEN l.SSN IS NOT NULL THEN l.CUST_PHONE ELSE c.CUST_PHONE END AS CUST_PHONE,
       c.CUST_STATE,
       CASE WHEN l.SSN IS NOT NULL THEN l.CUST_ZIP ELSE c.CUST_ZIP END AS CUST_ZIP,
       CASE WHEN l.SSN IS NOT NULL THEN l.FIRST_NAME ELSE c.FIRST_NAME END AS FIRST_NAME,
       CASE WHEN l.SSN IS NOT NULL THEN l.LAST_NAME ELSE c.LAST_NAME END AS LAST_NAME,
       CASE WHEN l.SSN IS NOT NULL THEN l.LAST_UPDATED ELSE c.LAST_UPDATED END AS LAST_UPDATED,
       CASE WHEN l.SSN IS NOT NULL THEN l.MIDDLE_NAME ELSE c.MIDDLE_NAME END AS MIDDLE_NAME,
       c.SSN,
       CASE WHEN l.SSN IS NOT NULL THEN l.FULL_STREET_ADDRESS ELSE c.FULL_STREET_ADDRESS END AS FULL_STREET_ADDRESS
FROM customer c LEFT JOIN latest l ON c.SSN = l.SSN
UNION ALL
SELECT CREDIT_CARD_NO, CUST_CITY, CUST_COUNTRY, CUST_EMAIL, CUST_PHONE, NULL, CUST_ZIP, FIRST_NAME, LAST_NAME,
       LAST_UPDATED, MIDDLE_NAME, SSN, FULL_STREET_ADDRESS
FROM latest l WHERE NOT EXISTS (SELECT 1 FROM customer c WHERE c.SSN = l.SSN)
UNION ALL
SELECT CREDIT_CARD_NO, CUST_CITY, CUST_COUNTRY, CUST_EMAIL, CUST_PHONE, NULL, CUST_ZIP, FIRST_NAME, LAST_NAME,
       LAST_UPDATED, MIDDLE_NAME, SSN, FULL_STREET_ADDRESS
FROM customer_requests WHERE SSN IS NULL
