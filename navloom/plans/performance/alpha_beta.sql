-- uses: fund_benchmark_map, return_pairs
SELECT
    amfi_code,
    benchmark_used,
    count(x) AS n_pairs,
    if(count(x) >= 30 AND min(x) < max(x), regr_intercept(y, x) * 252, NULL) AS alpha,
    if(count(x) >= 30 AND min(x) < max(x), regr_slope(y, x), NULL) AS beta
FROM fund_benchmark_map
LEFT JOIN return_pairs USING (amfi_code)
GROUP BY ALL
