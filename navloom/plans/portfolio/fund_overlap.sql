-- uses: current_holdings, clean_funds
WITH stocks AS (
    SELECT amfi_code, fund_house, stock_symbol, sum(weight_pct) AS weight
    FROM current_holdings JOIN clean_funds USING (amfi_code)
    GROUP BY ALL
)
SELECT
    a.amfi_code AS code_a,
    b.amfi_code AS code_b,
    fund_house,
    count(*) AS common_stocks,
    round(sum(least(a.weight, b.weight)), 6) AS overlap_pct
FROM stocks a
JOIN stocks b USING (fund_house, stock_symbol)
WHERE a.amfi_code < b.amfi_code
GROUP BY ALL
