WITH history AS ({history}),
txns AS (
    SELECT *, CAST(try_strptime(printf('%04d-%02d-%02d', YEAR, MONTH, DAY), '%Y-%m-%d') AS DATE) AS EVENT_DATE FROM card_txns
),
days AS (SELECT DISTINCT CREDIT_CARD_NO, EVENT_DATE FROM txns WHERE EVENT_DATE IS NOT NULL),
found AS (
    SELECT d.CREDIT_CARD_NO, d.EVENT_DATE, SSN, FIRST_NAME, LAST_NAME, CUST_CITY, CUST_STATE, CUST_ZIP, VALID_FROM
    FROM days d JOIN history h ON h.CREDIT_CARD_NO = d.CREDIT_CARD_NO AND h.VALID_FROM < CAST(d.EVENT_DATE + INTERVAL 1 DAY AS TIMESTAMPTZ)
    QUALIFY row_number() OVER (PARTITION BY d.CREDIT_CARD_NO, d.EVENT_DATE ORDER BY VALID_FROM DESC, SSN) = 1
)
SELECT TRANSACTION_ID, t.CREDIT_CARD_NO, BRANCH_CODE, TRANSACTION_VALUE, t.EVENT_DATE,
       SSN, FIRST_NAME, LAST_NAME, CUST_CITY, CUST_STATE, CUST_ZIP, VALID_FROM
FROM txns t LEFT JOIN found f ON f.CREDIT_CARD_NO = t.CREDIT_CARD_NO AND f.EVENT_DATE = t.EVENT_DATE
