WITH {curated},
totals AS (
    SELECT substr(TIMEID, 1, 6) AS YEAR_MONTH, TRANSACTION_TYPE,
           round(sum(CAST(TRANSACTION_VALUE AS DECIMAL(24, 6))), 2) AS T
    FROM credit WHERE TIMEID IS NOT NULL
    GROUP BY substr(TIMEID, 1, 6), TRANSACTION_TYPE
),
j AS (
    SELECT a.YEAR_MONTH, a.TRANSACTION_TYPE, a.T, b.T AS P,
           CAST(a.T * 100 AS HUGEINT) AS TC, CAST(b.T * 100 AS HUGEINT) AS PC
    FROM totals a LEFT JOIN totals b
      ON b.TRANSACTION_TYPE IS NOT DISTINCT FROM a.TRANSACTION_TYPE
     AND b.YEAR_MONTH = CASE WHEN substr(a.YEAR_MONTH, 5, 2) = '01'
                             THEN CAST(CAST(substr(a.YEAR_MONTH, 1, 4) AS INTEGER) - 1 AS VARCHAR) || '12'
                             ELSE substr(a.YEAR_MONTH, 1, 4) || lpad(CAST(CAST(substr(a.YEAR_MONTH, 5, 2) AS INTEGER) - 1 AS VARCHAR), 2, '0')
                        END
)
SELECT YEAR_MONTH, TRANSACTION_TYPE, CAST(T AS DOUBLE) AS TOTAL_VALUE, CAST(P AS DOUBLE) AS PREV_TOTAL_VALUE,
       CASE WHEN TC IS NULL OR PC IS NULL OR PC = 0 THEN NULL
            ELSE CAST(sign(TC - PC) * sign(PC) * ((2 * abs((TC - PC) * 10000) + abs(PC)) // (2 * abs(PC))) AS DOUBLE) / 100.0
       END AS CHANGE_PCT
FROM j
