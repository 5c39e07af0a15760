-- The value, in crore, and the number of transactions in each state. Redemptions add to both.
-- Amounts are summed as decimals, but for their whole trillions, which could overflow those.
SELECT
    state,
    double(round(sum(exact), -5) / 10000000) + sum(trillions) / 10000000 AS total_amount_crore,
    count(*) AS num_transactions
FROM (
    SELECT
        *,
        amount_inr % 1e12 AS rest,
        rest::DECIMAL(38, 16) AS exact,
        amount_inr - rest AS trillions
    FROM fact_transactions
)
GROUP BY ALL
ORDER BY total_amount_crore DESC, state NULLS LAST
