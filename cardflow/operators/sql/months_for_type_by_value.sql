WITH {curated}
SELECT substr(c.TIMEID, 5, 2) AS MONTH,
       CAST(round(sum(CAST(c.TRANSACTION_VALUE AS DECIMAL(24, 6))), 2) AS DOUBLE) AS Transaction_Amount
FROM credit c JOIN branch b ON c.BRANCH_CODE = b.BRANCH_CODE
WHERE lower(rtrim(c.TRANSACTION_TYPE)) = 'bills'
GROUP BY substr(c.TIMEID, 5, 2)
ORDER BY Transaction_Amount DESC NULLS LAST, MONTH ASC NULLS FIRST
