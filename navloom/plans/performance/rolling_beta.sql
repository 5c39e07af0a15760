-- uses: return_pairs
SELECT
    amfi_code,
    date,
    if(min(x) OVER recent < max(x) OVER recent, regr_slope(y, x) OVER recent, NULL) AS beta,
    stddev_samp(y - x) OVER recent * sqrt(252) AS tracking_error_pct
FROM return_pairs
WINDOW recent AS (PARTITION BY amfi_code ORDER BY date ROWS 89 PRECEDING)
QUALIFY count(*) OVER recent = 90
