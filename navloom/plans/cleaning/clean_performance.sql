-- uses: clean_funds
WITH parsed AS (
    SELECT
        nullif(COLUMNS('^(amfi_code|scheme_name|fund_house|category|plan|risk_grade)$'), ''),
        TRY_CAST(
            regexp_extract(
                COLUMNS('_pct$|_ratio$|^alpha$|^beta$'),
                '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$',
                1
            ) AS DOUBLE
        ),
        aum_crore,
        morningstar_rating
    FROM scheme_performance
    WHERE amfi_code IN (SELECT amfi_code FROM clean_funds)
)
SELECT
    amfi_code,
    scheme_name,
    fund_house,
    category,
    plan,
    if(isfinite(return_1yr_pct), return_1yr_pct, NULL) AS return_1yr_pct,
    if(isfinite(return_3yr_pct), return_3yr_pct, NULL) AS return_3yr_pct,
    if(isfinite(return_5yr_pct), return_5yr_pct, NULL) AS return_5yr_pct,
    if(isfinite(benchmark_3yr_pct), benchmark_3yr_pct, NULL) AS benchmark_3yr_pct,
    if(isfinite(alpha), alpha, NULL) AS alpha,
    if(isfinite(beta), beta, NULL) AS beta,
    if(isfinite(sharpe_ratio), sharpe_ratio, NULL) AS sharpe_ratio,
    if(isfinite(sortino_ratio), sortino_ratio, NULL) AS sortino_ratio,
    if(isfinite(std_dev_ann_pct), std_dev_ann_pct, NULL) AS std_dev_ann_pct,
    if(isfinite(max_drawdown_pct), max_drawdown_pct, NULL) AS max_drawdown_pct,
    if(isfinite(aum_crore), aum_crore, NULL) AS aum_crore,
    if(isfinite(expense_ratio_pct), expense_ratio_pct, NULL) AS expense_ratio_pct,
    morningstar_rating,
    risk_grade
FROM parsed
