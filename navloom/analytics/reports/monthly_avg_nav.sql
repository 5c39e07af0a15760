-- The average price in each calendar month, filled days included, of one fund or of all.
-- Prices are summed as decimals, but for their whole trillions, which could overflow those.
SELECT amfi_code, date_format(first_day, 'yyyy-MM') AS month, avg_nav
FROM (
    SELECT /*+ REBALANCE */
        amfi_code,
        trunc(nav_date, 'month') AS first_day,
        double(round((sum(exact) + bigint(sum(trillions) % count(nav))) / count(nav), 2))
            + (sum(trillions) - sum(trillions) % count(nav)) / count(nav) AS avg_nav
    FROM (
        SELECT
            *,
            nav % 1e12 AS rest,
            rest::DECIMAL(38, 16) AS exact,
            nav - rest AS trillions
        FROM fact_nav
    )
    WHERE :amfi_code IS NULL OR amfi_code = :amfi_code
    GROUP BY ALL
)
ORDER BY amfi_code, month
