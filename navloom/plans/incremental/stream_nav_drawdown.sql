-- uses: accepted_prices
SELECT
    amfi_code,
    count(*) AS n_prices,
    max(date) AS last_date,
    arg_max(nav, date) AS last_nav,
    max(nav) AS peak_nav,
    (last_nav / peak_nav - 1) * 100 AS drawdown_pct,
    min((nav / peak_so_far - 1) * 100) AS max_drawdown_pct
FROM (
    SELECT *, max(nav) OVER (PARTITION BY amfi_code ORDER BY date) AS peak_so_far
    FROM accepted_prices
    WHERE isodow(date) <= 5
)
GROUP BY amfi_code
