-- uses: clean_funds
SELECT
    amfi_code,
    nullif(upper(regexp_replace(stock_symbol, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')), '')
        AS stock_symbol,
    nullif(stock_name, '') AS stock_name,
    nullif(sector, '') AS sector,
    weight_pct,
    if(isfinite(market_value_cr), market_value_cr, NULL) AS market_value_cr,
    if(isfinite(current_price_inr), current_price_inr, NULL) AS current_price_inr,
    portfolio_date
FROM portfolio_holdings
WHERE isfinite(weight_pct) AND weight_pct > 0 AND amfi_code IN (SELECT amfi_code FROM clean_funds)
