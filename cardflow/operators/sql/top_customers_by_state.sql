WITH {curated},
totals AS (
    SELECT cu.CUST_STATE, cu.SSN,
           CAST(round(sum(CAST(c.TRANSACTION_VALUE AS DECIMAL(24, 6))), 2) AS DOUBLE) AS TOTAL_VALUE
    FROM credit c JOIN customer cu ON c.CREDIT_CARD_NO = cu.CREDIT_CARD_NO
    GROUP BY cu.CUST_STATE, cu.SSN
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY CUST_STATE ORDER BY TOTAL_VALUE DESC NULLS LAST, SSN ASC NULLS LAST) AS R
    FROM totals
)
SELECT CUST_STATE, CAST(R AS INTEGER) AS RANK, SSN, TOTAL_VALUE FROM ranked WHERE R <= 3
