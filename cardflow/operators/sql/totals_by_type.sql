WITH {curated}
SELECT TRANSACTION_TYPE,
       count(TRANSACTION_TYPE) AS Transaction_count,
       CAST(round(sum(CAST(TRANSACTION_VALUE AS DECIMAL(24, 6))), 2) AS DOUBLE) AS Transaction_Sum
FROM credit
GROUP BY TRANSACTION_TYPE
