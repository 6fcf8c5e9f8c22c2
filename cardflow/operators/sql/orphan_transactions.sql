WITH {curated},
flagged AS (
    SELECT c.*,
           NOT EXISTS (SELECT 1 FROM branches b WHERE b.BRANCH_CODE = c.BRANCH_CODE) AS UB,
           NOT EXISTS (SELECT 1 FROM cardholders h WHERE h.CREDIT_CARD_NO = c.CREDIT_CARD_NO) AS UC
    FROM credit c
)
SELECT TRANSACTION_ID, CREDIT_CARD_NO, CUST_SSN, BRANCH_CODE, TRANSACTION_TYPE, TRANSACTION_VALUE, TIMEID, RECEIVED_AT,
       CASE WHEN UB AND UC THEN 'unknown branch and card' WHEN UB THEN 'unknown branch' ELSE 'unknown card' END AS REASON
FROM flagged
WHERE UB OR UC
