WITH {landing}
SELECT * FROM customer_lines
