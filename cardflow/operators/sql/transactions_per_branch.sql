WITH {curated}
SELECT b.BRANCH_CODE AS BRANCH, count(*) AS TRANSACTION_COUNT
FROM credit c JOIN branch b ON c.BRANCH_CODE = b.BRANCH_CODE
GROUP BY b.BRANCH_CODE
ORDER BY TRANSACTION_COUNT, BRANCH
