WITH {curated}
SELECT r.REQUEST_ID,
       CASE WHEN r.SSN IS NOT NULL AND (
                EXISTS (SELECT 1 FROM customer c WHERE c.SSN = r.SSN)
                OR EXISTS (SELECT 1 FROM customer_requests q WHERE q.SSN = r.SSN AND q.REQUEST_ID < r.REQUEST_ID))
            THEN 'ROW UPDATED' ELSE 'ROW INSERTED' END AS MESSAGE
FROM customer_requests r
