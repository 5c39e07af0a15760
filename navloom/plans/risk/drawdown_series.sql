-- uses: clean_nav
SELECT
    amfi_code,
    date,
    nav,
    max(nav) OVER (PARTITION BY amfi_code ORDER BY date) AS peak_nav,
    (nav / peak_nav - 1) * 100 AS drawdown_pct
FROM clean_nav
