WITH {curated},
activity AS (
    SELECT cu.CUST_ZIP, substr(c.TIMEID, 1, 6) AS YM, count(*) AS N
    FROM credit c JOIN customer cu ON c.CREDIT_CARD_NO = cu.CREDIT_CARD_NO
    WHERE c.TIMEID IS NOT NULL AND cu.CUST_ZIP IS NOT NULL
    GROUP BY cu.CUST_ZIP, substr(c.TIMEID, 1, 6)
),
pick AS (SELECT CUST_ZIP, YM FROM activity ORDER BY N DESC, CUST_ZIP, YM LIMIT 1)
SELECT cu.CUST_ZIP, c.*
FROM credit c
JOIN customer cu ON c.CREDIT_CARD_NO = cu.CREDIT_CARD_NO
JOIN pick p ON cu.CUST_ZIP = p.CUST_ZIP AND substr(c.TIMEID, 1, 6) = p.YM
ORDER BY c.TIMEID DESC, c.TRANSACTION_ID
