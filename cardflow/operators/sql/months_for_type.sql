WITH {curated}
SELECT substr(c.TIMEID, 5, 2) AS MONTH, count(*) AS TRANSACTION_COUNT
FROM credit c JOIN branch b ON c.BRANCH_CODE = b.BRANCH_CODE
WHERE lower(rtrim(c.TRANSACTION_TYPE)) = 'bills'
GROUP BY substr(c.TIMEID, 5, 2)
ORDER BY TRANSACTION_COUNT DESC, MONTH ASC NULLS FIRST
