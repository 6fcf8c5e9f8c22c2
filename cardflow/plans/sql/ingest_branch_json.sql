WITH {landing}
SELECT * FROM branch_lines
