WITH {landing},
records AS (
    SELECT SSN, CREDIT_CARD_NO, FIRST_NAME, MIDDLE_NAME, LAST_NAME, APT_NO, STREET_NAME, CUST_CITY, CUST_STATE, CUST_COUNTRY, CUST_ZIP, CUST_PHONE, CUST_EMAIL,
           TRY_CAST(LAST_UPDATED AS TIMESTAMPTZ) AS VALID_FROM, 1 AS DELIVERED, FILE_NAME, LINE_NO
    FROM customer_lines
    UNION ALL
    SELECT SSN, CREDIT_CARD_NO, FIRST_NAME, MIDDLE_NAME, LAST_NAME, APT_NO, STREET_NAME, CUST_CITY, CUST_STATE, CUST_COUNTRY, CUST_ZIP, CUST_PHONE, CUST_EMAIL,
           TRY_CAST(LAST_UPDATED AS TIMESTAMPTZ), 0, NULL, NULL
    FROM cardholders
),
at_one_time AS (
    SELECT * FROM records
    WHERE SSN IS NOT NULL AND CREDIT_CARD_NO IS NOT NULL AND VALID_FROM IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY SSN, CREDIT_CARD_NO, VALID_FROM
        ORDER BY DELIVERED DESC, FILE_NAME DESC, LINE_NO DESC,
                 FIRST_NAME NULLS FIRST, MIDDLE_NAME NULLS FIRST, LAST_NAME NULLS FIRST, APT_NO NULLS FIRST, STREET_NAME NULLS FIRST, CUST_CITY NULLS FIRST, CUST_STATE NULLS FIRST, CUST_COUNTRY NULLS FIRST, CUST_ZIP NULLS FIRST, CUST_PHONE NULLS FIRST, CUST_EMAIL NULLS FIRST
    ) = 1
),
versions AS (
    SELECT * FROM at_one_time
    QUALIFY row(FIRST_NAME, MIDDLE_NAME, LAST_NAME, APT_NO, STREET_NAME, CUST_CITY, CUST_STATE, CUST_COUNTRY, CUST_ZIP, CUST_PHONE, CUST_EMAIL)
        IS DISTINCT FROM lag(row(FIRST_NAME, MIDDLE_NAME, LAST_NAME, APT_NO, STREET_NAME, CUST_CITY, CUST_STATE, CUST_COUNTRY, CUST_ZIP, CUST_PHONE, CUST_EMAIL))
        OVER (PARTITION BY SSN, CREDIT_CARD_NO ORDER BY VALID_FROM)
)
SELECT SSN, CREDIT_CARD_NO, FIRST_NAME, MIDDLE_NAME, LAST_NAME, APT_NO, STREET_NAME, CUST_CITY, CUST_STATE, CUST_COUNTRY, CUST_ZIP, CUST_PHONE, CUST_EMAIL,
       VALID_FROM, lead(VALID_FROM) OVER (PARTITION BY SSN, CREDIT_CARD_NO ORDER BY VALID_FROM) AS VALID_TO
FROM versions
