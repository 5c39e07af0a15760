-- Least squares by Gram-Schmidt: each factor in turn is taken out of the later ones and of y.
-- uses: clean_nav, benchmark_returns
WITH factors AS (
    SELECT
        date,
        max(return_pct) FILTER (index_name = 'NIFTY100') AS a,
        max(return_pct) FILTER (index_name = 'NIFTY_MIDCAP150') AS b,
        max(return_pct) FILTER (index_name = 'BSE_SMALLCAP') AS c,
        max(return_pct) FILTER (index_name = 'CRISIL_GILT') AS d
    FROM benchmark_returns
    GROUP BY date
), observed AS (
    SELECT amfi_code, daily_return_pct AS y, a, b, c, d
    FROM clean_nav JOIN factors USING (date)
    WHERE daily_return_pct + a + b + c + d IS NOT NULL
), on_a AS (
    SELECT
        *,
        regr_slope(b, a) OVER (PARTITION BY amfi_code) AS ba,
        regr_slope(c, a) OVER (PARTITION BY amfi_code) AS ca,
        regr_slope(d, a) OVER (PARTITION BY amfi_code) AS da,
        b - ba * a AS own_b
    FROM observed
), on_b AS (
    SELECT
        *,
        regr_slope(c, own_b) FILTER (isfinite(own_b)) OVER (PARTITION BY amfi_code) AS cb,
        regr_slope(d, own_b) FILTER (isfinite(own_b)) OVER (PARTITION BY amfi_code) AS db,
        c - ca * a - cb * own_b AS own_c
    FROM on_a
), on_c AS (
    SELECT
        *,
        regr_slope(d, own_c) FILTER (isfinite(own_c)) OVER (PARTITION BY amfi_code) AS dc,
        d - da * a - db * own_b - dc * own_c AS own_d
    FROM on_b
), fits AS (
    SELECT
        amfi_code,
        regr_slope(y, own_d) AS beta_gilt,
        regr_slope(y, own_c) - beta_gilt * max(dc) AS beta_small,
        regr_slope(y, own_b) - beta_gilt * max(db) - beta_small * max(cb) AS beta_mid,
        regr_slope(y, a) - beta_gilt * max(da) - beta_small * max(ca) - beta_mid * max(ba)
            AS beta_large,
        avg(y) - beta_large * avg(a) - beta_mid * avg(b) - beta_small * avg(c) - beta_gilt * avg(d)
            AS intercept,
        regr_r2(y, a) + regr_r2(y, own_b) + regr_r2(y, own_c) + regr_r2(y, own_d) AS r_squared
    FROM on_c
    WHERE isfinite(own_d)
    GROUP BY amfi_code
    HAVING min(y) < max(y)
        AND var_pop(own_b) > 1e-11 * var_pop(b)
        AND var_pop(own_c) > 1e-11 * var_pop(c)
        AND var_pop(own_d) > 1e-11 * var_pop(d)
)
SELECT amfi_code, n_days, intercept, beta_large, beta_mid, beta_small, beta_gilt, r_squared
FROM (SELECT amfi_code, count(*) AS n_days FROM observed GROUP BY ALL)
LEFT JOIN fits USING (amfi_code)
WHERE n_days >= 252
