-- uses: sip_continuity
SELECT
    count(*) AS investors,
    count(*) FILTER (at_risk) AS at_risk_investors,
    coalesce(100 * avg(at_risk::INT), 0) AS at_risk_pct
FROM sip_continuity
