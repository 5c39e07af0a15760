-- Each date on which both a fund (y) and its benchmark (x) have a return.
-- uses: clean_nav, fund_benchmark_map, benchmark_returns
SELECT amfi_code, n.date, daily_return_pct AS y, return_pct AS x
FROM clean_nav n
JOIN fund_benchmark_map USING (amfi_code)
JOIN benchmark_returns b ON index_name = benchmark_used AND b.date = n.date
WHERE daily_return_pct IS NOT NULL AND return_pct IS NOT NULL
