-- uses: clean_transactions
SELECT column_name, found_value, count(*) AS n_rows
FROM (
    SELECT 'transaction_type', transaction_type, ['SIP', 'Lumpsum', 'Redemption']
    FROM clean_transactions
    UNION ALL
    SELECT 'kyc_status', kyc_status, ['Verified', 'Pending']
    FROM clean_transactions
    UNION ALL
    SELECT 'payment_mode', payment_mode, ['UPI', 'Net Banking', 'Mandate', 'Cheque']
    FROM clean_transactions
    UNION ALL
    SELECT 'city_tier', city_tier, ['T30', 'B30']
    FROM clean_transactions
    UNION ALL
    SELECT 'age_group', age_group, ['18-24', '25-34', '35-44', '45-59', '60+']
    FROM clean_transactions
) AS cells (column_name, found_value, expected)
WHERE list_contains(expected, found_value) IS NOT TRUE
GROUP BY ALL
