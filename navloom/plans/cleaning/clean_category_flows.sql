SELECT
    nullif(month, '') AS month,
    nullif(regexp_replace(category, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '') AS category,
    if(isfinite(net_inflow_crore), net_inflow_crore, NULL) AS net_inflow_crore
FROM category_inflows
