-- uses: clean_holdings
SELECT
    sector,
    round(sum(weight_pct::VARCHAR::DECIMAL(38, 12)), 2)::DOUBLE AS total_weight_pct,
    count(DISTINCT amfi_code) AS num_funds_holding
FROM clean_holdings
GROUP BY ALL
