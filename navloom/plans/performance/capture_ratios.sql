-- uses: return_pairs, fund_benchmark_map
SELECT
    amfi_code,
    benchmark_used,
    count(*) FILTER (x > 0) AS up_days,
    if(up_days >= 30, 100 * avg(y) FILTER (x > 0) / avg(x) FILTER (x > 0), NULL) AS up_capture_pct,
    count(*) FILTER (x < 0) AS down_days,
    if(down_days >= 30, 100 * avg(y) FILTER (x < 0) / avg(x) FILTER (x < 0), NULL)
        AS down_capture_pct
FROM return_pairs
JOIN fund_benchmark_map USING (amfi_code)
GROUP BY amfi_code, benchmark_used
