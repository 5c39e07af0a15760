-- uses: clean_performance
SELECT amfi_code, scheme_name, expense_ratio_pct, if(expense_ratio_pct < 0.1, 'low', 'high') AS side
FROM clean_performance
WHERE expense_ratio_pct < 0.1 OR expense_ratio_pct > 2.5
