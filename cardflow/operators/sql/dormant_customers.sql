WITH {curated},
pairs AS (SELECT DISTINCT SSN, CREDIT_CARD_NO FROM customer)
SELECT p.SSN, p.CREDIT_CARD_NO,
       (SELECT max(c.TIMEID) FROM credit c WHERE c.CREDIT_CARD_NO = p.CREDIT_CARD_NO) AS LAST_TIMEID
FROM pairs p
WHERE NOT EXISTS (SELECT 1 FROM credit c WHERE c.CREDIT_CARD_NO = p.CREDIT_CARD_NO AND c.TIMEID LIKE '2018%')
