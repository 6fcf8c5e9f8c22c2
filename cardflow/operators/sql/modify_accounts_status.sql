WITH {curated}
SELECT r.REQUEST_ID,
       CASE WHEN EXISTS (SELECT 1 FROM customer c WHERE c.SSN = r.SSN)
            THEN 'Account details updated successfully' ELSE 'Customer does not exist' END AS MESSAGE
FROM account_edits r
