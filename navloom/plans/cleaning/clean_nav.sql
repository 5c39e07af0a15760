-- uses: accepted_prices
WITH calendar AS (
    SELECT amfi_code, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM accepted_prices
    GROUP BY amfi_code
)
SELECT
    c.amfi_code,
    c.date,
    nav,
    (nav / lag(nav) OVER (PARTITION BY c.amfi_code ORDER BY c.date) - 1) * 100 AS daily_return_pct
FROM calendar c
ASOF LEFT JOIN (SELECT * FROM accepted_prices WHERE isodow(date) <= 5) p
    ON c.amfi_code = p.amfi_code AND c.date >= p.date
WHERE isodow(c.date) <= 5
