WITH {curated},
cust AS (SELECT *, lower(rtrim(FIRST_NAME)) AS FK, lower(rtrim(LAST_NAME)) AS LK FROM customer),
m AS (
    SELECT r.REQUEST_ID, count(c.FK) AS N,
           min(c.FIRST_NAME) AS FIRST_NAME, min(c.MIDDLE_NAME) AS MIDDLE_NAME, min(c.LAST_NAME) AS LAST_NAME,
           min(c.FULL_STREET_ADDRESS) AS ADDR, min(c.CUST_CITY) AS CITY, min(c.CUST_STATE) AS STATE,
           min(c.CUST_ZIP) AS ZIP, min(c.CUST_EMAIL) AS EMAIL, min(c.CUST_PHONE) AS PHONE, min(c.CREDIT_CARD_NO) AS CARD
    FROM account_lookups r
    LEFT JOIN cust c ON c.FK = lower(rtrim(r.FIRST_NAME)) AND c.LK = lower(rtrim(r.LAST_NAME))
    GROUP BY r.REQUEST_ID
)
SELECT REQUEST_ID, CAST(1 AS INTEGER) AS LINE_NO, 'USER DOES NOT EXIST' AS ACCOUNT_DETAILS FROM m WHERE N = 0
UNION ALL SELECT REQUEST_ID, 1, 'MULTIPLE USERS MATCH' FROM m WHERE N > 1
UNION ALL SELECT REQUEST_ID, 1, 'Customer Name is: ' || FIRST_NAME || ' ' || MIDDLE_NAME || ' ' || LAST_NAME FROM m WHERE N = 1
UNION ALL SELECT REQUEST_ID, 2, 'Customer Address is: ' || ADDR || ' ' || CITY || ' , ' || STATE || ' ' || ZIP FROM m WHERE N = 1
UNION ALL SELECT REQUEST_ID, 3, 'Customer Email Address is: ' || EMAIL FROM m WHERE N = 1
UNION ALL SELECT REQUEST_ID, 4, 'Customer Phone Number is: ' || PHONE FROM m WHERE N = 1
UNION ALL SELECT REQUEST_ID, 5, 'Customer Credit Card Number is: ' || CARD FROM m WHERE N = 1
