WITH {curated},
counts AS (
    SELECT substr(TIMEID, 5, 2) AS MONTH, TRANSACTION_TYPE, count(*) AS TOTAL_COUNT
    FROM credit WHERE TIMEID IS NOT NULL
    GROUP BY substr(TIMEID, 5, 2), TRANSACTION_TYPE
),
totals AS (SELECT MONTH, sum(TOTAL_COUNT) AS MONTH_COUNT FROM counts GROUP BY MONTH)
SELECT c.MONTH, c.TRANSACTION_TYPE, c.TOTAL_COUNT,
       CAST((2 * c.TOTAL_COUNT * 100 * 10000 + t.MONTH_COUNT) // (2 * t.MONTH_COUNT) AS DOUBLE) / 10000.0 AS TRANSACTION_PERCENTAGE
FROM counts c JOIN totals t ON c.MONTH = t.MONTH
