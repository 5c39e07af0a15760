-- uses: priced_transactions, clean_nav
WITH bookings AS (
    SELECT *, transaction_type = 'Redemption' AS is_sale
    FROM priced_transactions
    WHERE units IS NOT NULL AND transaction_type IN ('SIP', 'Lumpsum', 'Redemption')
)
SELECT
    p.amfi_code,
    date AS nav_date,
    p.nav,
    count(units) AS n_transactions,
    sum(if(NOT is_sale, amount_inr, 0)) AS purchases_inr,
    sum(if(is_sale, amount_inr, 0)) AS redemptions_inr,
    sum(coalesce(sum(if(is_sale, -units, units)), 0)) OVER (PARTITION BY p.amfi_code ORDER BY date)
        AS units_outstanding,
    units_outstanding * p.nav AS assets_inr
FROM clean_nav p
LEFT JOIN bookings b ON p.amfi_code = b.amfi_code AND date = b.nav_date
WHERE p.nav IS NOT NULL
GROUP BY p.amfi_code, date, p.nav
