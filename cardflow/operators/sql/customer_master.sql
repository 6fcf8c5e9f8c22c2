WITH {landing},
records AS (
    SELECT SSN, CREDIT_CARD_NO, FIRST_NAME, MIDDLE_NAME, LAST_NAME, APT_NO, STREET_NAME, CUST_CITY, CUST_STATE, CUST_COUNTRY, CUST_ZIP, CUST_PHONE, CUST_EMAIL,
           LAST_UPDATED, FILE_NAME, LINE_NO FROM customer_lines
    UNION
    SELECT SSN, CREDIT_CARD_NO, FIRST_NAME, MIDDLE_NAME, LAST_NAME, APT_NO, STREET_NAME, CUST_CITY, CUST_STATE, CUST_COUNTRY, CUST_ZIP, CUST_PHONE, CUST_EMAIL,
           LAST_UPDATED, NULL, NULL FROM cardholders
),
placed AS (
    SELECT *, row_number() OVER (
        PARTITION BY SSN
        ORDER BY TRY_CAST(LAST_UPDATED AS TIMESTAMPTZ) DESC NULLS LAST, FILE_NAME DESC NULLS LAST, LINE_NO DESC NULLS LAST,
                 CREDIT_CARD_NO NULLS FIRST, FIRST_NAME NULLS FIRST, MIDDLE_NAME NULLS FIRST, LAST_NAME NULLS FIRST, APT_NO NULLS FIRST, STREET_NAME NULLS FIRST,
                 CUST_CITY NULLS FIRST, CUST_STATE NULLS FIRST, CUST_COUNTRY NULLS FIRST, CUST_ZIP NULLS FIRST, CUST_PHONE NULLS FIRST, CUST_EMAIL NULLS FIRST,
                 LAST_UPDATED NULLS FIRST
    ) AS PLACE
    FROM records WHERE SSN IS NOT NULL
),
filled AS (SELECT *, regexp_matches(STREET_NAME, '\S') AS HAS_STREET FROM placed),
addresses AS (SELECT * FROM filled WHERE HAS_STREET QUALIFY row_number() OVER (PARTITION BY SSN ORDER BY PLACE) = 1)
SELECT p.SSN, coalesce(list_sort(list(DISTINCT p.CREDIT_CARD_NO) FILTER (p.CREDIT_CARD_NO IS NOT NULL)), []) AS CREDIT_CARD_NOS,
       arg_min(p.FIRST_NAME, p.PLACE) FILTER (regexp_matches(p.FIRST_NAME, '\S')) AS FIRST_NAME,
       arg_min(p.MIDDLE_NAME, p.PLACE) FILTER (regexp_matches(p.MIDDLE_NAME, '\S')) AS MIDDLE_NAME,
       arg_min(p.LAST_NAME, p.PLACE) FILTER (regexp_matches(p.LAST_NAME, '\S')) AS LAST_NAME,
       any_value(a.APT_NO) AS APT_NO, any_value(a.STREET_NAME) AS STREET_NAME, any_value(a.CUST_CITY) AS CUST_CITY, any_value(a.CUST_STATE) AS CUST_STATE,
       any_value(a.CUST_COUNTRY) AS CUST_COUNTRY, any_value(a.CUST_ZIP) AS CUST_ZIP,
       arg_min(p.CUST_PHONE, p.PLACE) FILTER (p.CUST_PHONE IS NOT NULL) AS CUST_PHONE,
       arg_min(p.CUST_EMAIL, p.PLACE) FILTER (regexp_matches(p.CUST_EMAIL, '\S')) AS CUST_EMAIL,
       {now} AS LAST_UPDATED
FROM placed p LEFT JOIN addresses a USING (SSN)
GROUP BY p.SSN
