-- Industry SIP inflow and its published yearly growth, for the latest months that have a figure.
SELECT
    row_number() OVER (ORDER BY month DESC, sip_inflow_crore NULLS LAST, yoy_growth_pct) AS place,
    *
FROM (
    SELECT month, sip_inflow_crore, yoy_growth_pct
    FROM fact_sip_industry
    WHERE yoy_growth_pct IS NOT NULL
    ORDER BY month DESC, sip_inflow_crore NULLS LAST, yoy_growth_pct
    LIMIT :top_n
)
