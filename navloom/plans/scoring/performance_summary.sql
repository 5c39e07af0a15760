-- uses: fund_metrics, fund_scorecard
SELECT
    count(*) AS funds_analysed,
    avg(cagr_pct) AS avg_cagr_pct,
    avg(sharpe_ratio) AS avg_sharpe_ratio,
    avg(sortino_ratio) AS avg_sortino_ratio,
    avg(max_drawdown_pct) AS avg_max_drawdown_pct,
    first(amfi_code ORDER BY fund_score DESC, amfi_code) AS best_amfi_code,
    first(scheme_name ORDER BY fund_score DESC, amfi_code) AS best_scheme_name,
    max(fund_score) AS best_fund_score
FROM fund_metrics
JOIN (SELECT amfi_code, fund_score FROM fund_scorecard) USING (amfi_code)
