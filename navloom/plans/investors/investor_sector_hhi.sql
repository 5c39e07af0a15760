-- uses: investor_positions, current_holdings
WITH sectors AS (
    SELECT investor_id, sector, sum(value_inr * weight_pct / 100) AS exposure
    FROM investor_positions
    JOIN current_holdings USING (amfi_code)
    WHERE value_inr >= 1 AND sector IS NOT NULL
    GROUP BY ALL
)
SELECT
    investor_id,
    sum(exposure) AS exposure_inr,
    count(*) AS n_sectors,
    max(pct) AS top_sector_pct,
    sum(pct * pct) AS hhi
FROM (SELECT *, 100 * exposure / sum(exposure) OVER (PARTITION BY investor_id) AS pct FROM sectors)
GROUP BY ALL
