WITH {curated},
v AS (SELECT * FROM credit WHERE TRANSACTION_VALUE IS NOT NULL),
s AS (SELECT TRANSACTION_TYPE, avg(TRANSACTION_VALUE) AS M, stddev_pop(TRANSACTION_VALUE) AS SD FROM v GROUP BY TRANSACTION_TYPE)
SELECT v.TRANSACTION_ID, v.TRANSACTION_TYPE, v.TRANSACTION_VALUE, s.M AS TYPE_MEAN, s.SD AS TYPE_STDDEV,
       (v.TRANSACTION_VALUE - s.M) / s.SD AS Z_SCORE
FROM v JOIN s ON v.TRANSACTION_TYPE IS NOT DISTINCT FROM s.TRANSACTION_TYPE
WHERE s.SD > 0 AND abs((v.TRANSACTION_VALUE - s.M) / s.SD) > 3
