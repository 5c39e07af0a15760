-- uses: clean_transactions
SELECT
    amfi_code,
    date_trunc('week', transaction_date)::DATE AS week_start,
    transaction_type,
    count(*) AS num_transactions,
    sum(amount_inr) AS total_amount_inr
FROM clean_transactions
WHERE transaction_date IS NOT NULL
GROUP BY ALL
