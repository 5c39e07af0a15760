-- uses: fund_monthly_flows, clean_funds, clean_category_flows
SELECT
    month,
    sub_category,
    sum(own) / 10_000_000 AS own_net_crore,
    sum(published) AS industry_net_crore
FROM (
    SELECT month, sub_category, net_inflow_inr AS own, NULL AS published
    FROM fund_monthly_flows JOIN clean_funds USING (amfi_code)
    UNION ALL
    SELECT month, category, NULL, net_inflow_crore FROM clean_category_flows
)
WHERE month IS NOT NULL AND sub_category IS NOT NULL
GROUP BY ALL
