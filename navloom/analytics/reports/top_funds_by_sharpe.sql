-- The funds with the best supplied Sharpe ratio.
SELECT
    row_number() OVER (
        ORDER BY sharpe_ratio DESC, amfi_code,
            scheme_name NULLS LAST, fund_house NULLS LAST, return_3yr_pct NULLS LAST
    ) AS place,
    *
FROM (
    SELECT amfi_code, scheme_name, fund_house, sharpe_ratio, return_3yr_pct
    FROM fact_performance
    ORDER BY sharpe_ratio DESC, amfi_code,
        scheme_name NULLS LAST, fund_house NULLS LAST, return_3yr_pct NULLS LAST
    LIMIT :top_n
)
