-- The SIP rows of identified investors, with the days since the investor's previous dated one.
-- uses: clean_transactions
SELECT
    *,
    transaction_date
        - lag(transaction_date) OVER (PARTITION BY investor_id ORDER BY transaction_date) AS gap
FROM clean_transactions
WHERE transaction_type = 'SIP' AND investor_id IS NOT NULL
