WITH {curated}
SELECT CREDIT_CARD_NO, substr(TIMEID, 1, 6) AS STATEMENT_MONTH, count(*) AS TXN_COUNT,
       CAST(coalesce(round(sum(CASE WHEN TRANSACTION_VALUE > 0 THEN CAST(TRANSACTION_VALUE AS DECIMAL(24, 6)) END), 2), 0) AS DOUBLE) AS PURCHASES,
       CAST(coalesce(round(sum(CASE WHEN TRANSACTION_VALUE < 0 THEN CAST(TRANSACTION_VALUE AS DECIMAL(24, 6)) END), 2), 0) AS DOUBLE) AS CREDITS,
       CAST(coalesce(round(sum(CAST(TRANSACTION_VALUE AS DECIMAL(24, 6))), 2), 0) AS DOUBLE) AS NET
FROM credit
WHERE TIMEID IS NOT NULL
GROUP BY CREDIT_CARD_NO, substr(TIMEID, 1, 6)
