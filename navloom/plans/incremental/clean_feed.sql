-- The feed's transactions, cleaned like any others but with their repeats.
-- uses: csv_scan_transactions, type_spellings, clean_funds
SELECT f.* EXCLUDE (line_no) REPLACE (normal_form AS transaction_type)
FROM csv_scan_transactions f
LEFT JOIN type_spellings ON transaction_type = spelling
WHERE amount_inr > 0 AND amfi_code IN (SELECT amfi_code FROM clean_funds)
