-- uses: clean_transactions, clean_feed
WITH inserted AS (SELECT * FROM clean_feed EXCEPT SELECT * FROM clean_transactions)
SELECT
    strftime(transaction_date, '%Y-%m') AS month,
    count(*) FILTER (NOT is_new) AS rows_before,
    count(*) FILTER (is_new) AS rows_inserted,
    count(*) AS rows_after,
    sum(amount_inr) AS total_amount_inr
FROM (SELECT *, false AS is_new FROM clean_transactions UNION ALL SELECT *, true FROM inserted)
GROUP BY ALL
