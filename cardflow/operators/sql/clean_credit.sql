WITH {curated}
SELECT * FROM credit
