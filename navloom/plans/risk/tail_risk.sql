-- Each fund's unrounded value at risk, and the mean of its returns at or below that.
-- uses: clean_nav
WITH sorted AS (
    SELECT
        amfi_code,
        list(daily_return_pct ORDER BY daily_return_pct) AS r,
        (count(*) - 1) // 20 + 1 AS i,
        (count(*) - 1) % 20 / 20 AS fraction
    FROM clean_nav
    WHERE daily_return_pct IS NOT NULL
    GROUP BY ALL
)
SELECT
    amfi_code,
    len(r) AS n_returns,
    value_at_risk,
    list_avg([x FOR x IN r IF x <= value_at_risk]) AS tail_mean
FROM (SELECT *, r[i] + (coalesce(r[i + 1], r[i]) - r[i]) * fraction AS value_at_risk FROM sorted)
