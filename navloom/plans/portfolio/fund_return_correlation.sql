-- uses: clean_nav, clean_funds
WITH housed AS (
    SELECT amfi_code, fund_house, date, daily_return_pct AS r
    FROM clean_nav JOIN clean_funds USING (amfi_code)
    WHERE daily_return_pct IS NOT NULL
)
SELECT
    a.amfi_code AS code_a,
    b.amfi_code AS code_b,
    fund_house,
    count(*) AS n_days,
    if(min(a.r) < max(a.r) AND min(b.r) < max(b.r), corr(a.r, b.r), NULL) AS correlation
FROM housed a
JOIN housed b USING (fund_house, date)
WHERE a.amfi_code < b.amfi_code
GROUP BY ALL
HAVING count(*) >= 30
