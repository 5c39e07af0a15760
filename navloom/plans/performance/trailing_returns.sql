-- uses: clean_nav, clean_funds
WITH month_ends AS (
    SELECT amfi_code, date_trunc('month', date) AS first_day, arg_max(nav, date) AS month_nav
    FROM clean_nav
    WHERE nav IS NOT NULL
    GROUP BY ALL
), growth AS (
    SELECT
        m.amfi_code,
        strftime(m.first_day, '%Y-%m') AS month,
        m.month_nav,
        (m.month_nav / a.month_nav - 1) * 100 AS return_1m_pct,
        (m.month_nav / b.month_nav - 1) * 100 AS return_1yr_pct,
        (pow(m.month_nav / c.month_nav, 1 / 3) - 1) * 100 AS return_3yr_pct
    FROM month_ends m
    LEFT JOIN month_ends a
        ON a.amfi_code = m.amfi_code AND a.first_day = m.first_day - INTERVAL 1 MONTH
    LEFT JOIN month_ends b
        ON b.amfi_code = m.amfi_code AND b.first_day = m.first_day - INTERVAL 12 MONTH
    LEFT JOIN month_ends c
        ON c.amfi_code = m.amfi_code AND c.first_day = m.first_day - INTERVAL 36 MONTH
)
SELECT
    growth.*,
    CASE
        WHEN return_1yr_pct IS NOT NULL AND sub_category IS NOT NULL
        THEN (rank() OVER worst_first + count(*) OVER worst_first) / 2
            / count(return_1yr_pct) OVER (PARTITION BY month, sub_category)
    END AS peer_rank
FROM growth
JOIN clean_funds USING (amfi_code)
WINDOW worst_first AS (PARTITION BY month, sub_category ORDER BY return_1yr_pct)
