SELECT
    amfi_code,
    nullif(regexp_replace(fund_house, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '')
        AS fund_house,
    nullif(regexp_replace(scheme_name, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '')
        AS scheme_name,
    nullif(category, '') AS category,
    nullif(sub_category, '') AS sub_category,
    nullif(plan, '') AS plan,
    CASE
        WHEN regexp_full_match(launch_date, '\d{4}-\d\d-\d\d') AND launch_date NOT LIKE '0000%'
        THEN TRY_CAST(launch_date AS DATE)
    END AS launch_date,
    nullif(benchmark, '') AS benchmark,
    if(isfinite(expense_ratio_pct), expense_ratio_pct, NULL) AS expense_ratio_pct,
    if(isfinite(exit_load_pct), exit_load_pct, NULL) AS exit_load_pct,
    if(isfinite(min_sip_amount), min_sip_amount, NULL) AS min_sip_amount,
    if(isfinite(min_lumpsum_amount), min_lumpsum_amount, NULL) AS min_lumpsum_amount,
    nullif(fund_manager, '') AS fund_manager,
    nullif(risk_category, '') AS risk_category,
    nullif(sebi_category_code, '') AS sebi_category_code
FROM fund_master
WHERE amfi_code <> ''
QUALIFY row_number() OVER (PARTITION BY amfi_code ORDER BY line_no) = 1
