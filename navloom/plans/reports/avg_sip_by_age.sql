-- uses: clean_transactions
SELECT
    age_group,
    ((floor(2 * sum(amount_inr::VARCHAR::DECIMAL(38, 12)))::HUGEINT // count(*) + 1) // 2)::DOUBLE
        AS avg_sip_amount_inr,
    count(*) AS num_sips
FROM clean_transactions
WHERE transaction_type = 'SIP'
GROUP BY ALL
