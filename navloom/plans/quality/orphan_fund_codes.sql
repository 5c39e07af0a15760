-- uses: clean_funds
SELECT dataset, nullif(amfi_code, '') AS amfi_code, count(*) AS n_rows
FROM (
    SELECT 'nav_history' AS dataset, amfi_code FROM nav_history
    UNION ALL
    SELECT 'investor_transactions', amfi_code FROM investor_transactions
    UNION ALL
    SELECT 'scheme_performance', amfi_code FROM scheme_performance
    UNION ALL
    SELECT 'portfolio_holdings', amfi_code FROM portfolio_holdings
)
ANTI JOIN clean_funds USING (amfi_code)
GROUP BY 1, 2
