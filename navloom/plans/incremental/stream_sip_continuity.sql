-- uses: sip_continuity, instalments
SELECT investor_id, sip_count, max(transaction_date) AS last_sip_date, max_gap_days, at_risk
FROM sip_continuity
JOIN instalments USING (investor_id)
GROUP BY ALL
