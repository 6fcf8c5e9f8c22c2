WITH {curated},
months AS (SELECT DISTINCT substr(TIMEID, 1, 6) AS YEAR_MONTH FROM credit WHERE regexp_matches(substr(TIMEID, 1, 6), '^[0-9]{4}(0[1-9]|1[0-2])$')),
numbered AS (SELECT YEAR_MONTH, CAST(substr(YEAR_MONTH, 1, 4) AS INTEGER) * 12 + CAST(substr(YEAR_MONTH, 5, 2) AS INTEGER) - 1 AS NUMBER FROM months),
last_received AS (SELECT max(year(RECEIVED_AT) * 12 + month(RECEIVED_AT) - 1) AS NUMBER FROM credit),
ends AS (
    SELECT DISTINCT unnest(generate_series((SELECT min(NUMBER) FROM numbered), greatest((SELECT NUMBER FROM last_received), (SELECT max(NUMBER) FROM numbered)))) AS NUMBER
),
current AS (
    SELECT e.NUMBER, c.* FROM ends e JOIN credit c ON year(c.RECEIVED_AT) * 12 + month(c.RECEIVED_AT) - 1 <= e.NUMBER
    QUALIFY row_number() OVER (
        PARTITION BY e.NUMBER, TRANSACTION_ID
        ORDER BY RECEIVED_AT DESC, CREDIT_CARD_NO NULLS FIRST, CUST_SSN NULLS FIRST, BRANCH_CODE NULLS FIRST, TRANSACTION_TYPE NULLS FIRST,
                 TRANSACTION_VALUE NULLS FIRST, TIMEID NULLS FIRST
    ) = 1
),
totals AS (
    SELECT NUMBER, substr(TIMEID, 1, 6) AS YEAR_MONTH, count(*) AS N, CAST(round(sum(CAST(TRANSACTION_VALUE AS DECIMAL(24, 6))), 2) AS DOUBLE) AS V
    FROM current GROUP BY ALL
)
SELECT m.YEAR_MONTH, CAST(e.NUMBER - m.NUMBER AS INTEGER) AS MONTHS_LATER, coalesce(N, 0) AS TXN_COUNT, V AS TOTAL_VALUE
FROM numbered m JOIN ends e ON e.NUMBER >= m.NUMBER AND (e.NUMBER = m.NUMBER OR e.NUMBER <= (SELECT NUMBER FROM last_received))
LEFT JOIN totals t ON t.NUMBER = e.NUMBER AND t.YEAR_MONTH = m.YEAR_MONTH
