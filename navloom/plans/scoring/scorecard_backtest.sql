-- The whole scorecard is worked out afresh for every quarter end, from the prices up to then.
-- uses: clean_nav, clean_funds, fund_benchmark_map, benchmark_returns
WITH calendar AS (
    SELECT
        unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS as_of,
        max(date) AS horizon
    FROM clean_nav
), days AS (
    SELECT
        amfi_code,
        n.date,
        nav,
        daily_return_pct AS y,
        if(y IS NULL, NULL, return_pct) AS x,
        (nav / max(nav) OVER (PARTITION BY amfi_code ORDER BY n.date) - 1) * 100 AS drawdown
    FROM clean_nav n
    JOIN fund_benchmark_map USING (amfi_code)
    LEFT JOIN benchmark_returns b ON index_name = benchmark_used AND b.date = n.date
), measured AS (
    SELECT
        as_of,
        horizon,
        amfi_code,
        last(nav ORDER BY date) AS nav_then,
        (pow(nav_then / first(nav ORDER BY date), 252 / count(*)) - 1) * 100 AS cagr,
        (avg(y / 100) * 252 - 0.065) / (nullif(stddev_samp(y / 100), 0) * sqrt(252)) AS sharpe,
        if(count(x) >= 30 AND min(x) < max(x), regr_intercept(y, x) * 252, NULL) AS intercept,
        min(drawdown) AS deepest
    FROM calendar
    JOIN days ON date <= as_of
    WHERE quarter(as_of) <> quarter(as_of + 1)
    GROUP BY as_of, horizon, amfi_code
    HAVING count(*) >= 30
), metrics AS (
    SELECT
        measured.*,
        round_even(cagr * 100, 0) / 100 + 0 AS cagr_pct,
        round_even(sharpe * 100, 0) / 100 + 0 AS sharpe_ratio,
        round_even(intercept * 100, 0) / 100 + 0 AS alpha,
        round_even(deepest * 100, 0) / 100 + 0 AS max_drawdown_pct,
        expense_ratio_pct
    FROM measured
    JOIN clean_funds USING (amfi_code)
), ranked AS (
    SELECT
        *,
        (rank() OVER a + count(*) OVER a) / 2 / count(cagr_pct) OVER day AS by_return,
        (rank() OVER b + count(*) OVER b) / 2 / count(sharpe_ratio) OVER day AS by_sharpe,
        (rank() OVER c + count(*) OVER c) / 2 / count(alpha) OVER day AS by_alpha,
        (rank() OVER d + count(*) OVER d) / 2 / count(expense_ratio_pct) OVER day AS by_cost,
        (rank() OVER e + count(*) OVER e) / 2 / count(max_drawdown_pct) OVER day AS by_drawdown,
        0.30 * by_return + 0.25 * by_sharpe + 0.20 * by_alpha + 0.15 * by_cost + 0.10 * by_drawdown
            AS blend
    FROM metrics
    WINDOW
        day AS (PARTITION BY as_of),
        a AS (PARTITION BY as_of ORDER BY cagr_pct),
        b AS (PARTITION BY as_of ORDER BY sharpe_ratio),
        c AS (PARTITION BY as_of ORDER BY alpha),
        d AS (PARTITION BY as_of ORDER BY expense_ratio_pct DESC),
        e AS (PARTITION BY as_of ORDER BY max_drawdown_pct)
)
SELECT
    as_of,
    amfi_code,
    cagr_pct,
    sharpe_ratio,
    alpha,
    max_drawdown_pct,
    CASE
        WHEN cagr_pct + sharpe_ratio + alpha + expense_ratio_pct + max_drawdown_pct IS NOT NULL
        THEN round_even((blend * 100) * 10, 0) / 10
    END AS fund_score,
    CASE WHEN as_of + INTERVAL 1 YEAR <= horizon THEN (
        SELECT arg_max(nav, date)
        FROM clean_nav later
        WHERE later.amfi_code = ranked.amfi_code AND date > as_of
            AND date <= as_of + INTERVAL 1 YEAR
    ) / nav_then * 100 - 100 END AS next_year_return_pct
FROM ranked
