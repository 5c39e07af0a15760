-- uses: instalments
SELECT
    investor_id,
    min(transaction_date) AS start_date,
    max(transaction_date) AS end_date,
    count(*) AS sip_count,
    sum(amount_inr) AS total_inr,
    (SELECT max(transaction_date) FROM instalments) - max(transaction_date) <= 35 AS ongoing
FROM (
    SELECT
        *,
        count(*) FILTER (gap > 35) OVER (PARTITION BY investor_id ORDER BY transaction_date)
            AS streak
    FROM instalments
    WHERE transaction_date IS NOT NULL
)
GROUP BY investor_id, streak
