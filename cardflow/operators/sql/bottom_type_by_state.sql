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
