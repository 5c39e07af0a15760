-- Prices are summed in whole units of 1e-12, so that the mean can be rounded exactly.
-- uses: clean_nav
SELECT
    amfi_code,
    strftime(date, '%Y-%m') AS month,
    (sum(units) // count(units) + 5_000_000_000) // 10_000_000_000 / 100 AS avg_nav
FROM (
    SELECT *, (nav::VARCHAR::DECIMAL(38, 12) * 1_000_000_000_000)::HUGEINT AS units
    FROM clean_nav
)
GROUP BY ALL
