-- uses: clean_nav
WITH moments AS (
    SELECT
        amfi_code,
        count(*) AS n_rows,
        last(nav ORDER BY date) / first(nav ORDER BY date) AS growth,
        avg(r) * 252 - 0.065 AS excess,
        stddev_samp(r) AS deviation,
        stddev_samp(r) FILTER (r < 0) AS loss_deviation
    FROM (SELECT *, daily_return_pct / 100 AS r FROM clean_nav)
    GROUP BY amfi_code
)
SELECT
    amfi_code,
    n_rows,
    if(n_rows > 1, (pow(growth, 252 / n_rows) - 1) * 100, NULL) AS cagr_pct,
    deviation * sqrt(252) * 100 AS std_dev_ann_pct,
    excess / (nullif(deviation, 0) * sqrt(252)) AS sharpe_ratio,
    excess / (nullif(loss_deviation, 0) * sqrt(252)) AS sortino_ratio
FROM moments
