WITH {curated}
SELECT * FROM branch
