WITH {curated}
SELECT 'customer' AS TABLE_NAME, (SELECT count(*) FROM customer) AS ROWS,
       (SELECT count(*) FROM cardholders) - (SELECT count(*) FROM customer) AS QUARANTINED
UNION ALL SELECT 'branch', (SELECT count(*) FROM branch), 0
UNION ALL SELECT 'credit', (SELECT count(*) FROM credit), 0
