WITH dated AS (
    SELECT *, CAST(try_strptime(printf('%04d-%02d-%02d', YEAR, MONTH, DAY), '%Y-%m-%d') AS DATE) AS EVENT_DATE FROM card_txns
),
states AS (
    SELECT BRANCH_CODE, min(upper(trim(BRANCH_STATE))) AS STATE FROM branches WHERE trim(BRANCH_STATE) <> '' GROUP BY BRANCH_CODE
)
SELECT CREDIT_CARD_NO, EVENT_DATE, list_sort(list(DISTINCT STATE)) AS STATES, list_sort(list(DISTINCT TRANSACTION_ID)) AS TRANSACTION_IDS
FROM dated JOIN states USING (BRANCH_CODE)
WHERE EVENT_DATE IS NOT NULL AND epoch_us(RECEIVED_AT) < epoch_us(CAST(EVENT_DATE AS TIMESTAMP)) + 7 * 86400000000
GROUP BY CREDIT_CARD_NO, EVENT_DATE
HAVING count(DISTINCT STATE) > 1 AND count(DISTINCT TRANSACTION_ID) > 1
