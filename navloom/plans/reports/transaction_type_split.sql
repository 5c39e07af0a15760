-- uses: clean_transactions
SELECT
    transaction_type,
    count(*) AS num_transactions,
    round(sum(amount_inr::VARCHAR::DECIMAL(38, 12)), -5) / 10_000_000 AS total_amount_crore
FROM clean_transactions
GROUP BY ALL
