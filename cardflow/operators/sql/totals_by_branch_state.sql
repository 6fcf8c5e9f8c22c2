WITH {curated}
SELECT b.BRANCH_STATE,
       count(c.TRANSACTION_TYPE) AS Total_Transactions,
       CAST(round(sum(CAST(c.TRANSACTION_VALUE AS DECIMAL(24, 6))), 2) AS DOUBLE) AS Total_Values
FROM credit c JOIN branch b ON c.BRANCH_CODE = b.BRANCH_CODE
GROUP BY b.BRANCH_STATE
