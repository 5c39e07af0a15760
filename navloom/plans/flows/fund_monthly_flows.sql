-- uses: clean_transactions
SELECT
    * EXCLUDE (investors),
    sip_inr + lumpsum_inr - redemption_inr AS net_inflow_inr,
    sum(net_inflow_inr) OVER (PARTITION BY amfi_code ORDER BY month) AS cumulative_net_inr,
    investors
FROM (
    SELECT
        amfi_code,
        strftime(transaction_date, '%Y-%m') AS month,
        sum(if(transaction_type = 'SIP', amount_inr, 0)) AS sip_inr,
        sum(if(transaction_type = 'Lumpsum', amount_inr, 0)) AS lumpsum_inr,
        sum(if(transaction_type = 'Redemption', amount_inr, 0)) AS redemption_inr,
        count(DISTINCT investor_id) AS investors
    FROM clean_transactions
    WHERE transaction_date IS NOT NULL AND transaction_type IN ('SIP', 'Lumpsum', 'Redemption')
    GROUP BY ALL
)
