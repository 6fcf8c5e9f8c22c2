WITH {curated}
SELECT * FROM credit WHERE lower(rtrim(TRANSACTION_TYPE)) = 'bills'
