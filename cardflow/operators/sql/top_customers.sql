WITH {curated}
SELECT CUST_SSN,
       CAST(round(sum(CAST(TRANSACTION_VALUE AS DECIMAL(24, 6))), 2) AS DOUBLE) AS Transaction_Amount
FROM credit
GROUP BY CUST_SSN
ORDER BY Transaction_Amount DESC NULLS LAST, CUST_SSN ASC NULLS FIRST
LIMIT 10
