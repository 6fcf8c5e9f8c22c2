WITH {curated}
SELECT * FROM customer c
WHERE NOT EXISTS (
    SELECT 1 FROM closure_requests r WHERE lower(rtrim(r.FIRST_NAME)) = lower(rtrim(c.FIRST_NAME))
)
