-- uses: drawdown_series
SELECT amfi_code, min(drawdown_pct) AS max_drawdown_pct
FROM drawdown_series
GROUP BY ALL
