-- uses: clean_nav
SELECT
    amfi_code,
    count(*) AS days_tested,
    count(*) FILTER (is_breach) AS breaches,
    100 * breaches / days_tested AS breach_pct,
    max(date) FILTER (is_breach) AS last_breach_date
FROM (
    SELECT *, daily_return_pct < quantile_cont(daily_return_pct, 0.05) OVER year_before AS is_breach
    FROM clean_nav
    WHERE daily_return_pct IS NOT NULL
    WINDOW year_before AS (
        PARTITION BY amfi_code ORDER BY date ROWS BETWEEN 252 PRECEDING AND 1 PRECEDING
    )
    QUALIFY count(*) OVER year_before = 252
)
GROUP BY amfi_code
