-- uses: normalised_aum
SELECT
    dataset,
    key_name,
    key_date,
    count(*) AS n_rows,
    min(line_no) AS first_line_no,
    count(DISTINCT if(isfinite(compared), compared, 'nan'::DOUBLE)) > 1 AS conflicting
FROM (
    SELECT 'fund_master', amfi_code, NULL::DATE, line_no, expense_ratio_pct FROM fund_master
    UNION ALL
    SELECT 'nav_history', amfi_code, date, line_no, nav FROM nav_history
    UNION ALL
    SELECT 'benchmark_indices', index_name, date, line_no, close_value FROM benchmark_indices
    UNION ALL
    SELECT 'house_aum', fund_house, date, line_no, aum_crore FROM normalised_aum
) AS keyed (dataset, key_name, key_date, line_no, compared)
WHERE key_name <> '' AND (key_date IS NOT NULL OR dataset = 'fund_master')
GROUP BY ALL
HAVING count(*) > 1
