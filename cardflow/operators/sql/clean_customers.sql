WITH {curated}
SELECT * FROM customer
