-- uses: normalised_transactions, clean_funds
SELECT DISTINCT *
FROM normalised_transactions
WHERE amount_inr > 0 AND amfi_code IN (SELECT amfi_code FROM clean_funds)
