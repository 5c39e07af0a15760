-- uses: drawdown_series
SELECT
    amfi_code,
    min(date_before) AS peak_date,
    first(date ORDER BY nav, date) AS trough_date,
    last(date_after ORDER BY date) AS recovery_date,
    min(drawdown_pct) AS depth_pct,
    count(*) AS weekdays
FROM (
    SELECT
        *,
        lag(date) OVER in_order AS date_before,
        lead(date) OVER in_order AS date_after,
        count(*) FILTER (nav = peak_nav) OVER in_order AS run
    FROM drawdown_series
    WINDOW in_order AS (PARTITION BY amfi_code ORDER BY date)
)
WHERE nav < peak_nav
GROUP BY amfi_code, run
