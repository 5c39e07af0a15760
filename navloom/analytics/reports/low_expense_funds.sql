-- The funds whose expense ratio is below a limit, cheapest first.
SELECT amfi_code, scheme_name, fund_house, expense_ratio_pct
FROM dim_fund
WHERE expense_ratio_pct < :below_pct
ORDER BY expense_ratio_pct, amfi_code
