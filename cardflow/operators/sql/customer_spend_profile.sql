WITH {curated}
SELECT CUST_SSN, count(*) AS TXN_COUNT, CAST(round(sum(CAST(TRANSACTION_VALUE AS DECIMAL(24, 6))), 2) AS DOUBLE) AS TOTAL_VALUE, avg(TRANSACTION_VALUE) AS AVG_VALUE,
       min(TIMEID) AS FIRST_TIMEID, max(TIMEID) AS LAST_TIMEID, count(DISTINCT CREDIT_CARD_NO) AS CARD_COUNT
FROM credit
GROUP BY CUST_SSN
