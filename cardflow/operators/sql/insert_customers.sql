WITH {curated}
SELECT * FROM customer
UNION ALL
SELECT CREDIT_CARD_NO, CUST_CITY, CUST_COUNTRY, CUST_EMAIL, CUST_PHONE, CUST_STATE, CUST_ZIP, FIRST_NAME,
       LAST_NAME, LAST_UPDATED, MIDDLE_NAME, SSN, FULL_STREET_ADDRESS
FROM customer_requests
