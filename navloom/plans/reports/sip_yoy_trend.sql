-- uses: clean_sip_industry
SELECT
    row_number() OVER (ORDER BY month DESC, sip_inflow_crore, yoy_growth_pct)::INT AS place,
    month,
    sip_inflow_crore,
    yoy_growth_pct
FROM clean_sip_industry
WHERE yoy_growth_pct IS NOT NULL
QUALIFY place <= 12
