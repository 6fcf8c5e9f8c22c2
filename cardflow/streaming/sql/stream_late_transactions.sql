WITH dated AS (
    SELECT TRANSACTION_ID, RECEIVED_AT,
           CAST(try_strptime(printf('%04d-%02d-%02d', YEAR, MONTH, DAY), '%Y-%m-%d') AS DATE) AS EVENT_DATE
    FROM card_txns
)
SELECT TRANSACTION_ID, EVENT_DATE, RECEIVED_AT,
       CAST(date_diff('day', EVENT_DATE, CAST(timezone('UTC', RECEIVED_AT) AS DATE)) AS INTEGER) AS DELAY_DAYS
FROM dated
WHERE EVENT_DATE IS NOT NULL AND epoch_us(RECEIVED_AT) >= (epoch_us(CAST(EVENT_DATE AS TIMESTAMP)) + 3 * 86400000000)
