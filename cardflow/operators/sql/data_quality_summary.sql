WITH t AS (
    SELECT c.*,
           NOT EXISTS (SELECT 1 FROM branches b WHERE b.BRANCH_CODE = c.BRANCH_CODE) AS UB,
           NOT EXISTS (SELECT 1 FROM cardholders h WHERE h.CREDIT_CARD_NO = c.CREDIT_CARD_NO) AS UC,
           try_strptime(printf('%04d-%02d-%02d', YEAR, MONTH, DAY), '%Y-%m-%d') AS EV
    FROM card_txns c
),
versions AS (
    SELECT TRANSACTION_ID, count(*) AS V
    FROM (SELECT DISTINCT * FROM card_txns)
    GROUP BY TRANSACTION_ID
),
n AS (SELECT count(*) AS N FROM card_txns),
checks AS (
    SELECT 'repeated_row' AS CHECK_NAME, (SELECT N FROM n) - (SELECT count(*) FROM (SELECT DISTINCT * FROM card_txns)) AS FAILING_ROWS
    UNION ALL SELECT 'conflicting_id', (SELECT count(*) FROM card_txns c JOIN versions v ON c.TRANSACTION_ID = v.TRANSACTION_ID WHERE v.V >= 2)
    UNION ALL SELECT 'missing_type', (SELECT count(*) FROM t WHERE TRANSACTION_TYPE IS NULL)
    UNION ALL SELECT 'untrimmed_type', (SELECT count(*) FROM t WHERE regexp_matches(TRANSACTION_TYPE, '^\s|\s$'))
    UNION ALL SELECT 'missing_value', (SELECT count(*) FROM t WHERE TRANSACTION_VALUE IS NULL)
    UNION ALL SELECT 'negative_value', (SELECT count(*) FROM t WHERE TRANSACTION_VALUE < 0)
    UNION ALL SELECT 'invalid_date', (SELECT count(*) FROM t WHERE YEAR IS NULL OR MONTH IS NULL OR DAY IS NULL OR EV IS NULL)
    UNION ALL SELECT 'unknown_branch', (SELECT count(*) FROM t WHERE UB)
    UNION ALL SELECT 'unknown_card', (SELECT count(*) FROM t WHERE UC)
    UNION ALL SELECT 'late_arrival', (SELECT count(*) FROM t WHERE EV IS NOT NULL AND epoch_us(RECEIVED_AT) >= epoch_us(EV) + 3 * 86400000000)
)
SELECT CHECK_NAME, CAST(FAILING_ROWS AS BIGINT) AS FAILING_ROWS, (SELECT N FROM n) AS TOTAL_ROWS FROM checks
