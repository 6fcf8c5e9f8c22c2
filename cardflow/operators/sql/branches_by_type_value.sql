WITH {curated}
SELECT b.BRANCH_CODE AS Branch_Code,
       CAST(round(sum(CAST(c.TRANSACTION_VALUE AS DECIMAL(24, 6))), 2) AS DOUBLE) AS Transaction_Amount
FROM credit c JOIN branch b ON c.BRANCH_CODE = b.BRANCH_CODE
WHERE lower(rtrim(c.TRANSACTION_TYPE)) = 'healthcare'
GROUP BY b.BRANCH_CODE
ORDER BY Transaction_Amount DESC NULLS LAST, Branch_Code
