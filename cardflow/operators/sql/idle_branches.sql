SELECT DISTINCT BRANCH_CODE FROM branches b
WHERE BRANCH_CODE IS NOT NULL AND NOT EXISTS (SELECT 1 FROM card_txns t WHERE t.BRANCH_CODE = b.BRANCH_CODE)
