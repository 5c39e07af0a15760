-- uses: feed_lines, csv_scan_transactions
WITH judged AS (
    SELECT
        l.*,
        regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') AS is_well_quoted,
        regexp_full_match(fields[2], '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
            AND fields[2] NOT LIKE '0000%'
            AND TRY_CAST(fields[2][:10] AS DATE) IS NOT NULL AS has_date,
        (fields[5] IS NOT NULL AND amount_inr IS NULL)::INTEGER
            + (fields[11] IS NOT NULL AND annual_income_lakh IS NULL)::INTEGER AS n_bad_numbers
    FROM feed_lines l
    JOIN transaction_feed USING (line_no)
    LEFT JOIN csv_scan_transactions USING (line_no)
)
SELECT
    file_name,
    count(*) FILTER (status <> 'skipped') AS n_records,
    count(*) FILTER (status = 'rejected' AND NOT is_well_quoted) AS broken_quote_lines,
    count(*) FILTER (status = 'rejected' AND is_well_quoted) AS surplus_field_lines,
    count(*) FILTER (status = 'parsed' AND fields[2] IS NOT NULL AND NOT has_date) AS bad_dates,
    sum(if(status = 'parsed', n_bad_numbers, 0))::BIGINT AS bad_numbers,
    min(line_no) FILTER (status = 'rejected') AS first_broken_line,
    first_broken_line IS NULL AS accepted,
    if(accepted, n_records, 0) AS loaded_rows
FROM judged
GROUP BY file_name
