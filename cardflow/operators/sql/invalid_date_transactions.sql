SELECT TRANSACTION_ID, YEAR, MONTH, DAY,
       CASE WHEN YEAR IS NULL OR MONTH IS NULL OR DAY IS NULL THEN 'missing part' ELSE 'not a calendar date' END AS REASON
FROM card_txns
WHERE YEAR IS NULL OR MONTH IS NULL OR DAY IS NULL
   OR try_strptime(printf('%04d-%02d-%02d', YEAR, MONTH, DAY), '%Y-%m-%d') IS NULL
