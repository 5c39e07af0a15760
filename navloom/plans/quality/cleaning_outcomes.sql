-- uses: clean_funds, normalised_transactions, normalised_aum
WITH known AS (SELECT amfi_code, true AS is_known FROM clean_funds)
SELECT dataset, coalesce(reason, 'kept') AS outcome, count(*) AS n_rows
FROM (
    SELECT 'fund_master' AS dataset, CASE
        WHEN coalesce(amfi_code, '') = '' THEN 'no_code'
        WHEN row_number() OVER (PARTITION BY amfi_code ORDER BY line_no) > 1 THEN 'repeat'
    END AS reason
    FROM fund_master
    UNION ALL
    SELECT 'nav_history', CASE
        WHEN is_known IS NULL THEN 'unknown_fund'
        WHEN date IS NULL THEN 'no_date'
        WHEN row_number() OVER (PARTITION BY amfi_code, date ORDER BY line_no) > 1 THEN 'repeat'
        WHEN (isfinite(nav) AND nav > 0) IS NOT TRUE THEN 'bad_value'
        WHEN isodow(date) > 5 THEN 'weekend'
    END
    FROM nav_history LEFT JOIN known USING (amfi_code)
    UNION ALL
    SELECT 'investor_transactions', CASE
        WHEN (amount_inr > 0) IS NOT TRUE THEN 'bad_value'
        WHEN is_known IS NULL THEN 'unknown_fund'
        WHEN row_number() OVER (PARTITION BY whole_row) > 1 THEN 'repeat'
    END
    FROM normalised_transactions whole_row LEFT JOIN known USING (amfi_code)
    UNION ALL
    SELECT 'scheme_performance', CASE WHEN is_known IS NULL THEN 'unknown_fund' END
    FROM scheme_performance LEFT JOIN known USING (amfi_code)
    UNION ALL
    SELECT 'portfolio_holdings', CASE
        WHEN is_known IS NULL THEN 'unknown_fund'
        WHEN (isfinite(weight_pct) AND weight_pct > 0) IS NOT TRUE THEN 'bad_value'
    END
    FROM portfolio_holdings LEFT JOIN known USING (amfi_code)
    UNION ALL
    SELECT 'house_aum', CASE
        WHEN row_number() OVER (PARTITION BY fund_house, date ORDER BY line_no) > 1 THEN 'repeat'
    END
    FROM normalised_aum
    UNION ALL
    SELECT 'benchmark_indices', CASE
        WHEN row_number() OVER (PARTITION BY nullif(index_name, ''), date ORDER BY line_no) > 1
            THEN 'repeat'
        WHEN (isfinite(close_value) AND close_value > 0) IS NOT TRUE THEN 'bad_value'
    END
    FROM benchmark_indices
)
GROUP BY ALL
