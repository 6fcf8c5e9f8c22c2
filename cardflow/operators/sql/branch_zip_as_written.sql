WITH {curated}
SELECT BRANCH_CODE, BRANCH_NAME, BRANCH_STREET, BRANCH_CITY, BRANCH_STATE,
       CAST(b.BRANCH_ZIP AS INTEGER) AS BRANCH_ZIP,
       '(' || substr(BRANCH_PHONE, 1, 3) || ')' || substr(BRANCH_PHONE, 4, 3) || '-' || substr(BRANCH_PHONE, 7, 4) AS BRANCH_PHONE,
       LAST_UPDATED
FROM branches b
UNION ALL
SELECT NULL, NULL, NULL, NULL, NULL, 99999, NULL, NULL
