SELECT date, index_name, close_value
FROM (SELECT * REPLACE (nullif(index_name, '') AS index_name) FROM benchmark_indices)
QUALIFY row_number() OVER (PARTITION BY index_name, date ORDER BY line_no) = 1
    AND isfinite(close_value) AND close_value > 0
