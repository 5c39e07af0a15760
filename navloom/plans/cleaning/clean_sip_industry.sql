SELECT
    nullif(month, '') AS month,
    if(isfinite(sip_inflow_crore), sip_inflow_crore, NULL) AS sip_inflow_crore,
    if(isfinite(active_sip_accounts_crore), active_sip_accounts_crore, NULL)
        AS active_sip_accounts_crore,
    if(isfinite(new_sip_accounts_lakh), new_sip_accounts_lakh, NULL) AS new_sip_accounts_lakh,
    if(isfinite(sip_aum_lakh_crore), sip_aum_lakh_crore, NULL) AS sip_aum_lakh_crore,
    if(isfinite(yoy_growth_pct), yoy_growth_pct, NULL) AS yoy_growth_pct
FROM monthly_sip_inflows
