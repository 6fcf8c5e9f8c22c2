WITH {landing},
files AS (
    SELECT FILE_NAME,
           CASE WHEN contains(FILE_NAME, 'cdw_sapp_credit_') THEN 'credit'
                WHEN contains(FILE_NAME, 'cdw_sapp_custmer_') THEN 'customer'
                WHEN contains(FILE_NAME, 'cdw_sapp_branch_') THEN 'branch' END AS FILE_KIND,
           count(*) AS LINES
    FROM landing_lines GROUP BY FILE_NAME
),
good AS (
    SELECT FILE_NAME, count(*) AS LOADED FROM (
        SELECT FILE_NAME FROM credit_json UNION ALL SELECT FILE_NAME FROM customer_json UNION ALL SELECT FILE_NAME FROM branch_json
    ) GROUP BY FILE_NAME
)
SELECT f.FILE_NAME, f.FILE_KIND, f.LINES, coalesce(g.LOADED, 0) AS LOADED, f.LINES - coalesce(g.LOADED, 0) AS REJECTED
FROM files f LEFT JOIN good g ON f.FILE_NAME = g.FILE_NAME
WHERE f.FILE_KIND IS NOT NULL
