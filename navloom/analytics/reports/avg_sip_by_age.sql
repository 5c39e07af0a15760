-- The average SIP instalment of each age group in whole rupees, highest first.
-- Amounts are summed as decimals, but for their whole trillions, which could overflow those.
SELECT
    age_group,
    double(round((sum(exact) + bigint(sum(trillions) % count(amount_inr))) / count(amount_inr)))
        + (sum(trillions) - sum(trillions) % count(amount_inr)) / count(amount_inr)
        AS avg_sip_amount_inr,
    count(*) AS num_sips
FROM (
    SELECT
        *,
        amount_inr % 1e12 AS rest,
        rest::DECIMAL(38, 16) AS exact,
        amount_inr - rest AS trillions
    FROM fact_transactions
)
WHERE transaction_type = 'SIP'
GROUP BY ALL
ORDER BY avg_sip_amount_inr DESC, age_group NULLS LAST
