-- uses: clean_nav
SELECT
    amfi_code,
    date,
    nav,
    daily_return_pct,
    (r - avg(r) OVER baseline) / stddev_samp(r) OVER baseline AS z_score
FROM (SELECT *, daily_return_pct AS r FROM clean_nav)
WINDOW baseline AS (PARTITION BY amfi_code ORDER BY date ROWS BETWEEN 90 PRECEDING AND 1 PRECEDING)
QUALIFY count(r) OVER baseline = 90
    AND min(r) OVER baseline < max(r) OVER baseline
    AND abs(z_score) > 6
