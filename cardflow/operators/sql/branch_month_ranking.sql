WITH {curated},
totals AS (
    SELECT substr(c.TIMEID, 1, 6) AS YEAR_MONTH, c.BRANCH_CODE,
           round(sum(CAST(c.TRANSACTION_VALUE AS DECIMAL(24, 6))), 2) AS T
    FROM credit c JOIN branch b ON c.BRANCH_CODE = b.BRANCH_CODE
    WHERE c.TIMEID IS NOT NULL
    GROUP BY substr(c.TIMEID, 1, 6), c.BRANCH_CODE
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY YEAR_MONTH ORDER BY T DESC NULLS LAST) AS R FROM totals
)
SELECT a.YEAR_MONTH, a.BRANCH_CODE, CAST(a.T AS DOUBLE) AS TOTAL_VALUE, CAST(a.R AS INTEGER) AS VALUE_RANK,
       CAST(p.R AS INTEGER) AS PREV_RANK, CAST(p.R - a.R AS INTEGER) AS RANK_CHANGE
FROM ranked a LEFT JOIN ranked p
  ON p.BRANCH_CODE = a.BRANCH_CODE
 AND p.YEAR_MONTH = CASE WHEN substr(a.YEAR_MONTH, 5, 2) = '01'
                         THEN CAST(CAST(substr(a.YEAR_MONTH, 1, 4) AS INTEGER) - 1 AS VARCHAR) || '12'
                         ELSE substr(a.YEAR_MONTH, 1, 4) || lpad(CAST(CAST(substr(a.YEAR_MONTH, 5, 2) AS INTEGER) - 1 AS VARCHAR), 2, '0')
                    END
