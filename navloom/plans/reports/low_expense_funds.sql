-- uses: clean_funds
SELECT amfi_code, scheme_name, fund_house, expense_ratio_pct
FROM clean_funds
WHERE expense_ratio_pct < 1
