WITH uses AS (
    SELECT DISTINCT CREDIT_CARD_NO, lower(trim(TRANSACTION_TYPE)) AS TYPE,
           CAST(try_strptime(printf('%04d-%02d-%02d', YEAR, MONTH, DAY), '%Y-%m-%d') AS DATE) AS DAY
    FROM card_txns WHERE trim(TRANSACTION_TYPE) <> ''
),
dated AS (SELECT * FROM uses WHERE DAY IS NOT NULL),
shown AS (
    SELECT DISTINCT a.CREDIT_CARD_NO, [a.TYPE, b.TYPE] AS SEQUENCE
    FROM dated a JOIN dated b ON b.CREDIT_CARD_NO = a.CREDIT_CARD_NO AND b.DAY > a.DAY AND b.DAY <= a.DAY + 7
    UNION ALL
    SELECT DISTINCT a.CREDIT_CARD_NO, [a.TYPE, b.TYPE, c.TYPE]
    FROM dated a JOIN dated b ON b.CREDIT_CARD_NO = a.CREDIT_CARD_NO AND b.DAY > a.DAY AND b.DAY <= a.DAY + 7
    JOIN dated c ON c.CREDIT_CARD_NO = a.CREDIT_CARD_NO AND c.DAY > b.DAY AND c.DAY <= a.DAY + 7
)
SELECT SEQUENCE, count(*) AS CARDS, count(*) / (SELECT count(DISTINCT CREDIT_CARD_NO) FROM dated) AS CARD_SHARE
FROM shown GROUP BY SEQUENCE HAVING count(*) >= 0.01 * (SELECT count(DISTINCT CREDIT_CARD_NO) FROM dated)
