-- uses: trades, clean_nav
SELECT *, units * last_nav AS value_inr
FROM (
    SELECT
        investor_id,
        amfi_code,
        sum(if(direction > 0, amount_inr, 0)) AS invested_inr,
        sum(if(direction < 0, amount_inr, 0)) AS redeemed_inr,
        sum(direction * units) AS units
    FROM trades
    GROUP BY investor_id, amfi_code
)
JOIN (SELECT amfi_code, last(nav ORDER BY date) AS last_nav FROM clean_nav GROUP BY ALL)
    USING (amfi_code)
