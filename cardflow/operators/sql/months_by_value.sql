WITH {curated}
SELECT substr(TIMEID, 5, 2) AS MONTH,
       CAST(round(sum(CAST(TRANSACTION_VALUE AS DECIMAL(24, 6))), 2) AS DOUBLE) AS Transaction_Amount
FROM credit
GROUP BY substr(TIMEID, 5, 2)
ORDER BY Transaction_Amount DESC NULLS LAST, MONTH ASC NULLS FIRST
