-- Every line of the feed with its status, and its fields with quotes and missing values removed.
WITH split AS (
    SELECT
        *,
        [
            if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] AS fields
    FROM transaction_feed
)
SELECT
    line_no,
    file_name,
    CASE
        WHEN line_text IN (
            '',
            'investor_id,transaction_date,amfi_code,transaction_type,amount_inr,state,city,'
            || 'city_tier,age_group,gender,annual_income_lakh,payment_mode,kyc_status'
        ) THEN 'skipped'
        WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){1,13}') THEN 'parsed'
        ELSE 'rejected'
    END AS status,
    [
        CASE
            WHEN field NOT IN ('', 'NA', 'N/A', 'n/a', '#N/A', 'NULL', 'null', 'NaN', 'nan', 'None')
            THEN field
        END
        FOR field IN fields
    ] AS fields
FROM split
