-- uses: clean_transactions
SELECT
    state,
    round(sum(amount_inr::VARCHAR::DECIMAL(38, 12)), -5) / 10_000_000 AS total_amount_crore,
    count(*) AS num_transactions
FROM clean_transactions
GROUP BY ALL
