-- The values of the two charted metrics, with the number of bins for each.
-- uses: clean_performance
SELECT metric, if(metric = 'sharpe_ratio', 20, 15) AS bins, v
FROM (UNPIVOT clean_performance ON expense_ratio_pct, sharpe_ratio INTO NAME metric VALUE v)
