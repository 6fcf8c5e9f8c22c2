WITH {curated}
SELECT TRANSACTION_TYPE, count(TRANSACTION_VALUE) AS TRANSACTION_COUNT
FROM credit
GROUP BY TRANSACTION_TYPE
ORDER BY TRANSACTION_COUNT DESC, TRANSACTION_TYPE ASC NULLS FIRST
