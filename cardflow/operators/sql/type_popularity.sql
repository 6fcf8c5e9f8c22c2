WITH {curated}
SELECT c.TRANSACTION_TYPE, count(*) AS NUMBER_OF_BRANCHES
FROM credit c JOIN branch b ON c.BRANCH_CODE = b.BRANCH_CODE
GROUP BY c.TRANSACTION_TYPE
ORDER BY NUMBER_OF_BRANCHES DESC, TRANSACTION_TYPE ASC NULLS FIRST
