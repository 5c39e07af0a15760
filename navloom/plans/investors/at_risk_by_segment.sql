-- uses: instalments, sip_continuity
WITH latest AS (
    SELECT investor_id, min(COLUMNS('^(state|city_tier|age_group|payment_mode|kyc_status)$'))
    FROM (
        SELECT *
        FROM instalments
        QUALIFY transaction_date = max(transaction_date) OVER (PARTITION BY investor_id)
    )
    GROUP BY investor_id
)
SELECT
    attribute,
    segment,
    count(*) AS investors,
    count(*) FILTER (at_risk) AS at_risk_investors,
    100 * avg(at_risk::INT) AS at_risk_pct
FROM (SELECT * FROM sip_continuity LEFT JOIN latest USING (investor_id))
UNPIVOT INCLUDE NULLS (
    segment FOR attribute IN (state, city_tier, age_group, payment_mode, kyc_status)
)
GROUP BY ALL
