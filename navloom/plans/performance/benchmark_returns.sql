-- uses: clean_benchmarks
WITH closes AS (
    SELECT * FROM clean_benchmarks WHERE index_name IS NOT NULL AND date IS NOT NULL
), grid AS (
    SELECT index_name, unnest((SELECT list(DISTINCT date) FROM closes)) AS date
    FROM (SELECT DISTINCT index_name FROM closes)
)
SELECT
    g.index_name,
    g.date,
    close_value,
    (close_value / lag(close_value) OVER (PARTITION BY g.index_name ORDER BY g.date) - 1) * 100
        AS return_pct
FROM grid g
ASOF LEFT JOIN closes c ON g.index_name = c.index_name AND g.date >= c.date
