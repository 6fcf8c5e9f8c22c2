WITH a AS (
    SELECT SSN, count(*) AS ROW_COUNT, count(DISTINCT CREDIT_CARD_NO) AS CARD_COUNT
    FROM cardholders GROUP BY SSN HAVING count(*) >= 2
),
d AS (SELECT SSN, count(*) AS DISTINCT_ROWS FROM (SELECT DISTINCT * FROM cardholders) GROUP BY SSN)
SELECT a.SSN, a.ROW_COUNT, d.DISTINCT_ROWS, a.CARD_COUNT
FROM a JOIN d ON a.SSN IS NOT DISTINCT FROM d.SSN
