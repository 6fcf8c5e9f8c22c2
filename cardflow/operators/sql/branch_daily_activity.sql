WITH {curated}
SELECT BRANCH_CODE, TIMEID, count(*) AS TXN_COUNT, CAST(round(sum(CAST(TRANSACTION_VALUE AS DECIMAL(24, 6))), 2) AS DOUBLE) AS TOTAL_VALUE
FROM credit
WHERE TIMEID IS NOT NULL
GROUP BY BRANCH_CODE, TIMEID
