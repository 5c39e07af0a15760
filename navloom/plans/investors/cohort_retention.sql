-- uses: clean_transactions
WITH dated AS (
    SELECT *, date_trunc('month', min(transaction_date) OVER (PARTITION BY investor_id)) AS cohort
    FROM clean_transactions
    WHERE investor_id IS NOT NULL AND transaction_date IS NOT NULL
), sizes AS (
    SELECT cohort, count(DISTINCT investor_id) AS cohort_size FROM dated GROUP BY ALL
)
SELECT
    strftime(cohort, '%Y-%m') AS cohort_month,
    date_diff('month', cohort, transaction_date)::INT AS months_since,
    cohort_size,
    count(DISTINCT investor_id) AS active_investors,
    100 * count(DISTINCT investor_id) / cohort_size AS retention_pct
FROM dated
JOIN sizes USING (cohort)
WHERE transaction_type = 'SIP'
GROUP BY 1, 2, 3
