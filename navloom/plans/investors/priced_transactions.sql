-- uses: clean_transactions, clean_nav
SELECT
    investor_id,
    transaction_date,
    t.amfi_code,
    transaction_type,
    amount_inr,
    date AS nav_date,
    nav,
    amount_inr / nav AS units
FROM clean_transactions t
ASOF LEFT JOIN (SELECT * FROM clean_nav WHERE nav IS NOT NULL) p
    ON t.amfi_code = p.amfi_code AND transaction_date >= date
