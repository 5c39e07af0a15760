-- uses: clean_performance
SELECT
    row_number() OVER (
        ORDER BY sharpe_ratio DESC, amfi_code, scheme_name, fund_house, return_3yr_pct
    )::INT AS place,
    amfi_code,
    scheme_name,
    fund_house,
    sharpe_ratio,
    return_3yr_pct
FROM clean_performance
QUALIFY place <= 5
