WITH {curated}
SELECT TRANSACTION_ID, CREDIT_CARD_NO, TIMEID, TRANSACTION_VALUE,
       CAST(coalesce(round(sum(CAST(TRANSACTION_VALUE AS DECIMAL(24, 6))) OVER (
           PARTITION BY CREDIT_CARD_NO ORDER BY TIMEID, TRANSACTION_ID
           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 2), 0) AS DOUBLE) AS CUMULATIVE_VALUE
FROM credit
WHERE TIMEID IS NOT NULL
