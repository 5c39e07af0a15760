-- The number and the value, in crore, of the transactions of each type.
-- Amounts are summed as decimals, but for their whole trillions, which could overflow those.
SELECT
    transaction_type,
    count(*) AS num_transactions,
    double(round(sum(exact), -5) / 10000000) + sum(trillions) / 10000000 AS total_amount_crore
FROM (
    SELECT
        *,
        amount_inr % 1e12 AS rest,
        rest::DECIMAL(38, 16) AS exact,
        amount_inr - rest AS trillions
    FROM fact_transactions
)
GROUP BY ALL
