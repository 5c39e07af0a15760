-- The priced purchases (direction 1) and redemptions (direction -1) of identified investors.
-- uses: priced_transactions
SELECT *, if(transaction_type = 'Redemption', -1, 1) AS direction
FROM priced_transactions
WHERE investor_id IS NOT NULL
    AND units IS NOT NULL
    AND transaction_type IN ('SIP', 'Lumpsum', 'Redemption')
