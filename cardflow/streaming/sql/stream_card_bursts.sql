WITH dated AS (
    SELECT *, CAST(try_strptime(printf('%04d-%02d-%02d', YEAR, MONTH, DAY), '%Y-%m-%d') AS DATE) AS EVENT_DATE FROM card_txns
),
counted AS (
    SELECT * FROM dated
    WHERE EVENT_DATE IS NOT NULL AND epoch_us(RECEIVED_AT) < epoch_us(CAST(EVENT_DATE AS TIMESTAMP)) + 7 * 86400000000
),
days AS (SELECT DISTINCT CREDIT_CARD_NO, EVENT_DATE FROM counted),
runs AS (SELECT *, EVENT_DATE - CAST(row_number() OVER (PARTITION BY CREDIT_CARD_NO ORDER BY EVENT_DATE) AS INTEGER) AS RUN FROM days)
SELECT CREDIT_CARD_NO, min(EVENT_DATE) AS FIRST_DATE, max(EVENT_DATE) AS LAST_DATE,
       count(DISTINCT TRANSACTION_ID) AS TXN_COUNT, count(DISTINCT BRANCH_CODE) AS BRANCHES
FROM counted JOIN runs USING (CREDIT_CARD_NO, EVENT_DATE)
GROUP BY CREDIT_CARD_NO, RUN HAVING count(DISTINCT TRANSACTION_ID) >= 5
