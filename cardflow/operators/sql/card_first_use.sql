WITH used AS (
    SELECT CREDIT_CARD_NO, try_cast(format('{:04d}-{:02d}-{:02d}', YEAR, MONTH, DAY) AS DATE) AS USED FROM card_txns
),
cards AS (
    SELECT CREDIT_CARD_NO, CAST(ISSUED_AT AS DATE) AS ISSUED, CAST(NULL AS DATE) AS USED FROM card_issues
    UNION ALL SELECT CREDIT_CARD_NO, NULL, USED FROM used
)
SELECT CREDIT_CARD_NO, min(ISSUED) AS ISSUE_DATE, min(USED) AS FIRST_USE, max(USED) AS LAST_USE,
       CAST(min(USED) - min(ISSUED) AS INTEGER) AS DAYS_TO_FIRST_USE
FROM cards GROUP BY CREDIT_CARD_NO
