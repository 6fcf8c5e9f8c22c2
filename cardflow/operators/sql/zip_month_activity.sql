WITH {curated}
SELECT cu.CUST_ZIP, substr(c.TIMEID, 1, 6) AS YEAR_MONTH, count(*) AS TXN_COUNT,
       CAST(round(sum(CAST(c.TRANSACTION_VALUE AS DECIMAL(24, 6))), 2) AS DOUBLE) AS TOTAL_VALUE
FROM credit c JOIN customer cu ON c.CREDIT_CARD_NO = cu.CREDIT_CARD_NO
WHERE c.TIMEID IS NOT NULL
GROUP BY cu.CUST_ZIP, substr(c.TIMEID, 1, 6)
