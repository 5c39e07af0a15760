-- uses: feed_lines
WITH parsed AS (
    SELECT
        *,
        [
            TRY_CAST(
                regexp_extract(field, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DOUBLE
            )
            FOR field IN fields
        ] AS numbers
    FROM feed_lines
    WHERE status = 'parsed'
)
SELECT
    line_no,
    fields[1] AS investor_id,
    CASE
        WHEN regexp_full_match(fields[2], '\d{4}-\d\d-\d\d') AND fields[2] NOT LIKE '0000%'
        THEN TRY_CAST(fields[2] AS DATE)
    END AS transaction_date,
    fields[3] AS amfi_code,
    fields[4] AS transaction_type,
    if(isfinite(numbers[5]), numbers[5], NULL) AS amount_inr,
    fields[6] AS state,
    fields[7] AS city,
    fields[8] AS city_tier,
    fields[9] AS age_group,
    fields[10] AS gender,
    if(isfinite(numbers[11]), numbers[11], NULL) AS annual_income_lakh,
    fields[12] AS payment_mode,
    fields[13] AS kyc_status
FROM parsed
