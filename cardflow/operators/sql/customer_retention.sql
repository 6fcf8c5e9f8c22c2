WITH active AS (
    SELECT DISTINCT CUST_SSN, make_date(YEAR, MONTH, 1) AS M FROM card_txns
    WHERE CUST_SSN IS NOT NULL AND YEAR IS NOT NULL AND MONTH BETWEEN 1 AND 12
),
cohorts AS (SELECT CUST_SSN, min(M) AS C FROM active GROUP BY CUST_SSN),
sizes AS (SELECT C, count(*) AS N FROM cohorts GROUP BY C),
months AS (SELECT unnest(generate_series((SELECT min(M) FROM active), (SELECT max(M) FROM active), INTERVAL 1 MONTH)) AS M),
found AS (SELECT C, M, count(*) AS A FROM active JOIN cohorts USING (CUST_SSN) GROUP BY C, M)
SELECT C AS COHORT_MONTH, CAST(datediff('month', C, CAST(months.M AS DATE)) AS INTEGER) AS MONTHS_SINCE, N AS COHORT_SIZE,
       coalesce(A, 0) AS ACTIVE_CUSTOMERS, coalesce(A, 0) / N AS RETENTION
FROM sizes JOIN months ON months.M >= C LEFT JOIN found USING (C, M)
