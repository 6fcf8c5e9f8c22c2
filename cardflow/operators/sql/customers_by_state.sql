WITH {curated}
SELECT CUST_STATE, count(CREDIT_CARD_NO) AS CUSTOMER_COUNT
FROM customer
GROUP BY CUST_STATE
ORDER BY CUSTOMER_COUNT DESC, CUST_STATE ASC NULLS FIRST
