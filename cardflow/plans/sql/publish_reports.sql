-- Rows of each standard report: the count of its own reference statement.
SELECT 'totals_by_type' AS REPORT_NAME, (SELECT count(*) FROM (
        WITH {curated}
        SELECT TRANSACTION_TYPE,
               count(TRANSACTION_TYPE) AS Transaction_count,
               CAST(round(sum(CAST(TRANSACTION_VALUE AS DECIMAL(24, 6))), 2) AS DOUBLE) AS Transaction_Sum
        FROM credit
        GROUP BY TRANSACTION_TYPE
    )) AS ROWS
UNION ALL
SELECT 'totals_by_branch_state' AS REPORT_NAME, (SELECT count(*) FROM (
        WITH {curated}
        SELECT b.BRANCH_STATE,
               count(c.TRANSACTION_TYPE) AS Total_Transactions,
               CAST(round(sum(CAST(c.TRANSACTION_VALUE AS DECIMAL(24, 6))), 2) AS DOUBLE) AS Total_Values
        FROM credit c JOIN branch b ON c.BRANCH_CODE = b.BRANCH_CODE
        GROUP BY b.BRANCH_STATE
    )) AS ROWS
UNION ALL
SELECT 'type_frequency' AS REPORT_NAME, (SELECT count(*) FROM (
        WITH {curated}
        SELECT TRANSACTION_TYPE, count(TRANSACTION_VALUE) AS TRANSACTION_COUNT
        FROM credit
        GROUP BY TRANSACTION_TYPE
        ORDER BY TRANSACTION_COUNT DESC, TRANSACTION_TYPE ASC NULLS FIRST
    )) AS ROWS
UNION ALL
SELECT 'customers_by_state' AS REPORT_NAME, (SELECT count(*) FROM (
        WITH {curated}
        SELECT CUST_STATE, count(CREDIT_CARD_NO) AS CUSTOMER_COUNT
        FROM customer
        GROUP BY CUST_STATE
        ORDER BY CUSTOMER_COUNT DESC, CUST_STATE ASC NULLS FIRST
    )) AS ROWS
UNION ALL
SELECT 'top_customers' AS REPORT_NAME, (SELECT count(*) FROM (
        WITH {curated}
        SELECT CUST_SSN,
               CAST(round(sum(CAST(TRANSACTION_VALUE AS DECIMAL(24, 6))), 2) AS DOUBLE) AS Transaction_Amount
        FROM credit
        GROUP BY CUST_SSN
        ORDER BY Transaction_Amount DESC NULLS LAST, CUST_SSN ASC NULLS FIRST
        LIMIT 10
    )) AS ROWS
UNION ALL
SELECT 'months_by_value' AS REPORT_NAME, (SELECT count(*) FROM (
        WITH {curated}
        SELECT substr(TIMEID, 5, 2) AS MONTH,
               CAST(round(sum(CAST(TRANSACTION_VALUE AS DECIMAL(24, 6))), 2) AS DOUBLE) AS Transaction_Amount
        FROM credit
        GROUP BY substr(TIMEID, 5, 2)
        ORDER BY Transaction_Amount DESC NULLS LAST, MONTH ASC NULLS FIRST
    )) AS ROWS
UNION ALL
SELECT 'branches_by_type_value' AS REPORT_NAME, (SELECT count(*) FROM (
        WITH {curated}
        SELECT b.BRANCH_CODE AS Branch_Code,
               CAST(round(sum(CAST(c.TRANSACTION_VALUE AS DECIMAL(24, 6))), 2) AS DOUBLE) AS Transaction_Amount
        FROM credit c JOIN branch b ON c.BRANCH_CODE = b.BRANCH_CODE
        WHERE lower(rtrim(c.TRANSACTION_TYPE)) = 'healthcare'
        GROUP BY b.BRANCH_CODE
        ORDER BY Transaction_Amount DESC NULLS LAST, Branch_Code
    )) AS ROWS
UNION ALL
SELECT 'busiest_branch_per_day' AS REPORT_NAME, (SELECT count(*) FROM (
        WITH {curated},
        counts AS (
            SELECT c.TIMEID, c.BRANCH_CODE, count(*) AS N
            FROM credit c JOIN branch b ON c.BRANCH_CODE = b.BRANCH_CODE
            WHERE c.TIMEID IS NOT NULL
            GROUP BY c.TIMEID, c.BRANCH_CODE
        ),
        day_max AS (SELECT TIMEID, max(N) AS MAX_N FROM counts GROUP BY TIMEID)
        SELECT min(c.BRANCH_CODE) AS BRANCH_CODE, c.TIMEID AS TRANSACTION_DATE, max(c.N) AS NUM_TRANSACTIONS
        FROM counts c JOIN day_max d ON c.TIMEID = d.TIMEID AND c.N = d.MAX_N
        GROUP BY c.TIMEID
    )) AS ROWS
UNION ALL
SELECT 'transactions_per_branch' AS REPORT_NAME, (SELECT count(*) FROM (
        WITH {curated}
        SELECT b.BRANCH_CODE AS BRANCH, count(*) AS TRANSACTION_COUNT
        FROM credit c JOIN branch b ON c.BRANCH_CODE = b.BRANCH_CODE
        GROUP BY b.BRANCH_CODE
        ORDER BY TRANSACTION_COUNT, BRANCH
    )) AS ROWS
UNION ALL
SELECT 'type_popularity' AS REPORT_NAME, (SELECT count(*) FROM (
        WITH {curated}
        SELECT c.TRANSACTION_TYPE, count(*) AS NUMBER_OF_BRANCHES
        FROM credit c JOIN branch b ON c.BRANCH_CODE = b.BRANCH_CODE
        GROUP BY c.TRANSACTION_TYPE
        ORDER BY NUMBER_OF_BRANCHES DESC, TRANSACTION_TYPE ASC NULLS FIRST
    )) AS ROWS
UNION ALL
SELECT 'months_for_type' AS REPORT_NAME, (SELECT count(*) FROM (
        WITH {curated}
        SELECT substr(c.TIMEID, 5, 2) AS MONTH, count(*) AS TRANSACTION_COUNT
        FROM credit c JOIN branch b ON c.BRANCH_CODE = b.BRANCH_CODE
        WHERE lower(rtrim(c.TRANSACTION_TYPE)) = 'bills'
        GROUP BY substr(c.TIMEID, 5, 2)
        ORDER BY TRANSACTION_COUNT DESC, MONTH ASC NULLS FIRST
    )) AS ROWS
UNION ALL
SELECT 'type_share_by_month' AS REPORT_NAME, (SELECT count(*) FROM (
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
    )) AS ROWS
UNION ALL
SELECT 'top_type_by_state' AS REPORT_NAME, (SELECT count(*) FROM (
        WITH {curated},
        counts AS (
            SELECT b.BRANCH_STATE, c.TRANSACTION_TYPE, count(*) AS N
            FROM credit c JOIN branch b ON c.BRANCH_CODE = b.BRANCH_CODE
            WHERE b.BRANCH_STATE IS NOT NULL
            GROUP BY b.BRANCH_STATE, c.TRANSACTION_TYPE
        ),
        extreme AS (SELECT BRANCH_STATE, max(N) AS M FROM counts GROUP BY BRANCH_STATE)
        SELECT c.BRANCH_STATE, c.N AS TRANSACTION_COUNT, c.TRANSACTION_TYPE
        FROM counts c JOIN extreme e ON c.BRANCH_STATE = e.BRANCH_STATE AND c.N = e.M
    )) AS ROWS
UNION ALL
SELECT 'bottom_type_by_state' AS REPORT_NAME, (SELECT count(*) FROM (
        WITH {curated},
        counts AS (
            SELECT b.BRANCH_STATE, c.TRANSACTION_TYPE, count(*) AS N
            FROM credit c JOIN branch b ON c.BRANCH_CODE = b.BRANCH_CODE
            WHERE b.BRANCH_STATE IS NOT NULL
            GROUP BY b.BRANCH_STATE, c.TRANSACTION_TYPE
        ),
        extreme AS (SELECT BRANCH_STATE, min(N) AS M FROM counts GROUP BY BRANCH_STATE)
        SELECT c.BRANCH_STATE, c.N AS TRANSACTION_COUNT, c.TRANSACTION_TYPE
        FROM counts c JOIN extreme e ON c.BRANCH_STATE = e.BRANCH_STATE AND c.N = e.M
    )) AS ROWS
UNION ALL
SELECT 'top_type_by_month' AS REPORT_NAME, (SELECT count(*) FROM (
        WITH {curated},
        counts AS (
            SELECT substr(c.TIMEID, 5, 2) AS MONTH, c.TRANSACTION_TYPE, count(*) AS N
            FROM credit c JOIN branch b ON c.BRANCH_CODE = b.BRANCH_CODE
            GROUP BY substr(c.TIMEID, 5, 2), c.TRANSACTION_TYPE
        ),
        maxima AS (SELECT MONTH, max(N) AS M FROM counts GROUP BY MONTH)
        SELECT c.MONTH, c.TRANSACTION_TYPE, c.N AS MAX_COUNT
        FROM counts c JOIN maxima m ON c.MONTH IS NOT DISTINCT FROM m.MONTH AND c.N = m.M
    )) AS ROWS
