-- uses: clean_funds, clean_performance
SELECT
    (SELECT count(*) FROM clean_funds) AS total_funds,
    (SELECT count(DISTINCT fund_house) FROM clean_funds) AS fund_houses,
    (SELECT count(DISTINCT category) FROM clean_funds) AS categories,
    (SELECT count(DISTINCT sub_category) FROM clean_funds) AS sub_categories,
    avg(expense_ratio_pct) AS avg_expense_ratio_pct,
    avg(sharpe_ratio) AS avg_sharpe_ratio,
    avg(beta) AS avg_beta,
    avg(alpha) AS avg_alpha,
    max(return_5yr_pct) AS max_return_5yr_pct,
    min(return_5yr_pct) AS min_return_5yr_pct
FROM clean_performance
