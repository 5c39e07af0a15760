-- uses: investor_positions
SELECT
    amfi_code,
    count(*) AS n_holders,
    sum(value_inr) AS value_inr,
    first(investor_id ORDER BY value_inr DESC, investor_id) AS top_investor_id,
    max(pct) AS top_investor_pct,
    sum(pct * pct) AS hhi
FROM (
    SELECT *, 100 * value_inr / sum(value_inr) OVER (PARTITION BY amfi_code) AS pct
    FROM investor_positions
    WHERE value_inr >= 1
)
GROUP BY amfi_code
