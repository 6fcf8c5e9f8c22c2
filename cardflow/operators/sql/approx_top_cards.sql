WITH counts AS (SELECT CREDIT_CARD_NO, count(*) AS N FROM card_txns GROUP BY CREDIT_CARD_NO)
SELECT CREDIT_CARD_NO, CAST(N AS DOUBLE) AS APPROX_COUNT
FROM counts
WHERE N >= (SELECT count(*) FROM card_txns) * 0.01
