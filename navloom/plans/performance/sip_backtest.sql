-- uses: clean_nav, clean_benchmarks, fund_benchmark_map
WITH firsts AS (
    SELECT amfi_code, date, nav, benchmark_used, year(date) * 12 + month(date) AS month_no
    FROM clean_nav
    JOIN fund_benchmark_map USING (amfi_code)
    WHERE nav IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY amfi_code, month_no ORDER BY date) = 1
), days AS (
    SELECT f.*, close_value
    FROM firsts f
    ASOF LEFT JOIN clean_benchmarks b ON benchmark_used = index_name AND f.date >= b.date
)
SELECT
    paid.amfi_code,
    strftime(min(paid.date), '%Y-%m') AS start_month,
    n_months,
    avg(ended.nav / paid.nav) AS sip_multiple,
    arg_min(ended.nav / paid.nav, paid.date) AS lumpsum_multiple,
    if(count(paid.close_value) = n_months, avg(ended.close_value / paid.close_value), NULL)
        AS benchmark_multiple
FROM (SELECT *, unnest([12, 36]) AS n_months FROM days) ended
JOIN days paid
    ON paid.amfi_code = ended.amfi_code AND ended.month_no - paid.month_no BETWEEN 1 AND n_months
GROUP BY paid.amfi_code, ended.month_no, n_months
HAVING count(*) = n_months
