-- uses: clean_aum
SELECT
    fund_house,
    date AS aum_date,
    aum_crore,
    lag(date) OVER reports AS previous_date,
    (aum_crore / lag(aum_crore) OVER reports - 1) * 100 AS growth_pct,
    100 * aum_crore / sum(aum_crore) OVER (PARTITION BY date) AS share_pct,
    rank() OVER (PARTITION BY date ORDER BY aum_crore DESC)::INT AS size_rank
FROM clean_aum
WHERE date IS NOT NULL AND fund_house IS NOT NULL AND aum_crore > 0
WINDOW reports AS (PARTITION BY fund_house ORDER BY date)
