-- uses: current_holdings, clean_funds
SELECT
    stock_symbol,
    count(DISTINCT amfi_code) AS n_funds,
    count(DISTINCT fund_house) AS n_houses,
    sum(market_value_cr) AS market_value_cr,
    100 * max(house_value) FILTER (fund_house IS NOT NULL) / nullif(sum(market_value_cr), 0)
        AS top_house_pct
FROM (
    SELECT *, sum(market_value_cr) OVER (PARTITION BY stock_symbol, fund_house) AS house_value
    FROM current_holdings JOIN clean_funds USING (amfi_code)
)
WHERE stock_symbol IS NOT NULL
GROUP BY stock_symbol
