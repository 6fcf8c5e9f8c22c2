WITH {landing}
SELECT * FROM credit_lines
