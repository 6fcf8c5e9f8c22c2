WITH dated AS (
    SELECT *, CAST(try_strptime(printf('%04d-%02d-%02d', YEAR, MONTH, DAY), '%Y-%m-%d') AS DATE) AS EVENT_DATE
    FROM card_txns
)
SELECT EVENT_DATE, BRANCH_CODE, count(*) AS TXN_COUNT,
       CAST(round(sum(CAST(TRANSACTION_VALUE AS DECIMAL(24, 6))), 2) AS DOUBLE) AS TOTAL_VALUE
FROM dated
WHERE EVENT_DATE IS NOT NULL AND epoch_us(RECEIVED_AT) < (epoch_us(CAST(EVENT_DATE AS TIMESTAMP)) + 7 * 86400000000)
GROUP BY EVENT_DATE, BRANCH_CODE
