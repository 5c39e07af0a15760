-- The total portfolio weight of each sector, not weighted by fund size, and how many funds hold it.
-- Weights are summed as decimals, but for their whole trillions, which could overflow those.
SELECT
    sector,
    double(round(sum(exact), 2)) + sum(trillions) AS total_weight_pct,
    count(DISTINCT amfi_code) AS num_funds_holding
FROM (
    SELECT
        *,
        weight_pct % 1e12 AS rest,
        rest::DECIMAL(38, 16) AS exact,
        weight_pct - rest AS trillions
    FROM fact_portfolio
)
GROUP BY ALL
ORDER BY total_weight_pct DESC, sector NULLS LAST
