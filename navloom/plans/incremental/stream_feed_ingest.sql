-- uses: feed_lines, csv_scan_transactions, clean_funds
SELECT
    file_name,
    count(*) AS n_lines,
    count(*) FILTER (status = 'skipped') AS skipped_lines,
    count(*) FILTER (status = 'rejected') AS rejected_lines,
    count(*) FILTER (status = 'parsed' AND amount_inr IS NULL) AS invalid_rows,
    count(amount_inr) AS valid_rows,
    coalesce(sum(amount_inr), 0) AS valid_amount_inr
FROM feed_lines
LEFT JOIN (
    SELECT line_no, amount_inr
    FROM csv_scan_transactions
    WHERE amount_inr > 0 AND amfi_code IN (SELECT amfi_code FROM clean_funds)
) USING (line_no)
GROUP BY ALL
