-- uses: clean_transactions, clean_sip_industry
WITH monthly AS (
    SELECT state, date_trunc('month', transaction_date) AS first_day, sum(amount_inr) AS sip_inr
    FROM clean_transactions
    WHERE transaction_type = 'SIP' AND transaction_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    m.state,
    strftime(m.first_day, '%Y-%m') AS month,
    m.sip_inr,
    (m.sip_inr / earlier.sip_inr - 1) * 100 AS growth_pct,
    (
        SELECT avg(yoy_growth_pct)
        FROM clean_sip_industry i
        WHERE i.month = strftime(m.first_day, '%Y-%m')
    ) AS industry_growth_pct
FROM monthly m
LEFT JOIN monthly earlier
    ON earlier.state IS NOT DISTINCT FROM m.state
    AND earlier.first_day = m.first_day - INTERVAL 12 MONTH
