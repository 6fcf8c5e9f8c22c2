WITH {curated}
SELECT r.REQUEST_ID,
       CASE WHEN EXISTS (SELECT 1 FROM customer c WHERE c.SSN = r.SSN)
            THEN 'USER EXISTS' ELSE 'USER DOES NOT EXISTS' END AS MESSAGE
FROM account_lookups r
