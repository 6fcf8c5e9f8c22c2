-- Good lines of the delivered files, parsed with each file kind's schema.
-- A line is good when it is one complete JSON object and no numeric key
-- holds a value of another JSON type; missing keys and JSON nulls are NULL.
credit_json AS (
    SELECT FILE_NAME, LINE_NO, LINE FROM landing_lines
    WHERE contains(FILE_NAME, 'cdw_sapp_credit_') AND trim(LINE) <> '' AND json_valid(LINE) AND json_type(LINE) = 'OBJECT'
      AND coalesce(json_type(LINE, '$.BRANCH_CODE'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
      AND coalesce(json_type(LINE, '$.CUST_SSN'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
      AND coalesce(json_type(LINE, '$.DAY'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
      AND coalesce(json_type(LINE, '$.MONTH'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
      AND coalesce(json_type(LINE, '$.TRANSACTION_ID'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
      AND coalesce(json_type(LINE, '$.YEAR'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
      AND coalesce(json_type(LINE, '$.TRANSACTION_VALUE'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
),
credit_lines AS (
    SELECT FILE_NAME, LINE_NO,
           CAST(json_extract_string(LINE, '$.BRANCH_CODE') AS BIGINT) AS BRANCH_CODE,
           json_extract_string(LINE, '$.CREDIT_CARD_NO') AS CREDIT_CARD_NO,
           CAST(json_extract_string(LINE, '$.CUST_SSN') AS BIGINT) AS CUST_SSN,
           CAST(json_extract_string(LINE, '$.DAY') AS BIGINT) AS DAY,
           CAST(json_extract_string(LINE, '$.MONTH') AS BIGINT) AS MONTH,
           CAST(json_extract_string(LINE, '$.TRANSACTION_ID') AS BIGINT) AS TRANSACTION_ID,
           json_extract_string(LINE, '$.TRANSACTION_TYPE') AS TRANSACTION_TYPE,
           CAST(json_extract_string(LINE, '$.TRANSACTION_VALUE') AS DOUBLE) AS TRANSACTION_VALUE,
           CAST(json_extract_string(LINE, '$.YEAR') AS BIGINT) AS YEAR
    FROM credit_json
),
customer_json AS (
    SELECT FILE_NAME, LINE_NO, LINE FROM landing_lines
    WHERE contains(FILE_NAME, 'cdw_sapp_custmer_') AND trim(LINE) <> '' AND json_valid(LINE) AND json_type(LINE) = 'OBJECT'
      AND coalesce(json_type(LINE, '$.SSN'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
      AND coalesce(json_type(LINE, '$.CUST_PHONE'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
),
customer_lines AS (
    SELECT FILE_NAME, LINE_NO,
           CAST(json_extract_string(LINE, '$.SSN') AS BIGINT) AS SSN,
           json_extract_string(LINE, '$.CREDIT_CARD_NO') AS CREDIT_CARD_NO,
           json_extract_string(LINE, '$.FIRST_NAME') AS FIRST_NAME,
           json_extract_string(LINE, '$.MIDDLE_NAME') AS MIDDLE_NAME,
           json_extract_string(LINE, '$.LAST_NAME') AS LAST_NAME,
           json_extract_string(LINE, '$.APT_NO') AS APT_NO,
           json_extract_string(LINE, '$.STREET_NAME') AS STREET_NAME,
           json_extract_string(LINE, '$.CUST_CITY') AS CUST_CITY,
           json_extract_string(LINE, '$.CUST_STATE') AS CUST_STATE,
           json_extract_string(LINE, '$.CUST_COUNTRY') AS CUST_COUNTRY,
           json_extract_string(LINE, '$.CUST_ZIP') AS CUST_ZIP,
           CAST(json_extract_string(LINE, '$.CUST_PHONE') AS BIGINT) AS CUST_PHONE,
           json_extract_string(LINE, '$.CUST_EMAIL') AS CUST_EMAIL,
           json_extract_string(LINE, '$.LAST_UPDATED') AS LAST_UPDATED
    FROM customer_json
),
branch_json AS (
    SELECT FILE_NAME, LINE_NO, LINE FROM landing_lines
    WHERE contains(FILE_NAME, 'cdw_sapp_branch_') AND trim(LINE) <> '' AND json_valid(LINE) AND json_type(LINE) = 'OBJECT'
      AND coalesce(json_type(LINE, '$.BRANCH_CODE'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
      AND coalesce(json_type(LINE, '$.BRANCH_ZIP'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
),
branch_lines AS (
    SELECT FILE_NAME, LINE_NO,
           CAST(json_extract_string(LINE, '$.BRANCH_CODE') AS BIGINT) AS BRANCH_CODE,
           json_extract_string(LINE, '$.BRANCH_NAME') AS BRANCH_NAME,
           json_extract_string(LINE, '$.BRANCH_STREET') AS BRANCH_STREET,
           json_extract_string(LINE, '$.BRANCH_CITY') AS BRANCH_CITY,
           json_extract_string(LINE, '$.BRANCH_STATE') AS BRANCH_STATE,
           CAST(json_extract_string(LINE, '$.BRANCH_ZIP') AS BIGINT) AS BRANCH_ZIP,
           json_extract_string(LINE, '$.BRANCH_PHONE') AS BRANCH_PHONE,
           json_extract_string(LINE, '$.LAST_UPDATED') AS LAST_UPDATED
    FROM branch_json
)
