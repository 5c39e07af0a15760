-- Every delivered spelling of a transaction type, and its normal form.
-- uses: csv_scan_transactions
WITH stripped AS (
    SELECT
        transaction_type AS spelling,
        regexp_replace(transaction_type, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS bare
    FROM (
        SELECT transaction_type FROM investor_transactions
        UNION
        SELECT transaction_type FROM csv_scan_transactions
    )
), titled AS (
    SELECT
        spelling,
        array_to_string(
            [upper(run[1]) || lower(run[2:]) FOR run IN regexp_extract_all(bare, '\pL+|\PL+')], ''
        ) AS title
    FROM stripped
)
SELECT spelling, if(title = 'Sip', 'SIP', nullif(title, '')) AS normal_form
FROM titled
