WITH {curated},
pick AS (SELECT CREDIT_CARD_NO FROM card_txns GROUP BY CREDIT_CARD_NO ORDER BY count(*) DESC, CREDIT_CARD_NO LIMIT 1)
SELECT cu.FIRST_NAME, cu.LAST_NAME, c.*
FROM credit c JOIN customer cu ON c.CREDIT_CARD_NO = cu.CREDIT_CARD_NO
WHERE c.CREDIT_CARD_NO = (SELECT CREDIT_CARD_NO FROM pick) AND c.TIMEID BETWEEN '20180101' AND '20181231'
ORDER BY c.TIMEID DESC, c.TRANSACTION_ID
