-- uses: clean_nav, accepted_prices
SELECT
    amfi_code,
    min(date) AS gap_start,
    max(date) AS gap_end,
    count(*) AS weekdays,
    min(nav) AS filled_nav
FROM (
    SELECT
        c.*,
        p.nav IS NULL AS is_missing,
        count(p.nav) OVER (PARTITION BY amfi_code ORDER BY date) AS run
    FROM clean_nav c LEFT JOIN accepted_prices p USING (amfi_code, date)
)
WHERE is_missing
GROUP BY amfi_code, run
