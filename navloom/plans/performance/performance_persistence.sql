-- uses: clean_nav, clean_funds
WITH year_ends AS (
    SELECT amfi_code, year(date)::INT AS nav_year, nav
    FROM clean_nav
    WHERE nav IS NOT NULL AND year(date + if(isodow(date) = 5, 3, 1)) > year(date)
), gains AS (
    SELECT amfi_code, sub_category, b.nav_year, (b.nav / a.nav - 1) * 100 AS gain
    FROM year_ends a
    JOIN year_ends b USING (amfi_code)
    JOIN clean_funds USING (amfi_code)
    WHERE b.nav_year = a.nav_year + 1 AND sub_category IS NOT NULL
), quartiles AS (
    SELECT
        amfi_code,
        nav_year,
        5 - ceil(
            2 * (rank() OVER worst_first + count(*) OVER worst_first)
                / count(*) OVER (PARTITION BY nav_year, sub_category)
        )::INT AS quartile
    FROM gains
    WINDOW worst_first AS (PARTITION BY nav_year, sub_category ORDER BY gain)
)
SELECT
    b.nav_year,
    a.quartile AS quartile_before,
    b.quartile,
    count(*) AS n_funds,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY b.nav_year, a.quartile) AS share_pct
FROM quartiles a
JOIN quartiles b USING (amfi_code)
WHERE b.nav_year = a.nav_year + 1
GROUP BY 1, 2, 3
