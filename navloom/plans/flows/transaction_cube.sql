-- uses: clean_transactions
SELECT
    grouping(transaction_year, state, age_group, transaction_type)::INT AS rolled_up,
    transaction_year,
    state,
    age_group,
    transaction_type,
    count(*) AS num_transactions,
    sum(amount_inr) AS total_amount_inr,
    count(DISTINCT investor_id) AS investors
FROM (SELECT *, year(transaction_date)::INT AS transaction_year FROM clean_transactions)
GROUP BY CUBE (transaction_year, state, age_group, transaction_type)
HAVING count(*) > 0
