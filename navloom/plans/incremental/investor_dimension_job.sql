-- uses: clean_transactions, clean_feed
WITH days AS (
    SELECT
        investor_id,
        transaction_date AS day,
        count(*) AS n,
        [
            last(min(state) IGNORE NULLS) OVER history,
            last(min(city) IGNORE NULLS) OVER history,
            last(min(city_tier) IGNORE NULLS) OVER history,
            last(min(age_group) IGNORE NULLS) OVER history,
            last(min(kyc_status) IGNORE NULLS) OVER history
        ] AS profile
    FROM (SELECT * FROM clean_transactions UNION SELECT * FROM clean_feed)
    WHERE investor_id IS NOT NULL AND transaction_date IS NOT NULL
    GROUP BY investor_id, transaction_date
    WINDOW history AS (PARTITION BY investor_id ORDER BY transaction_date)
), starts AS (
    SELECT investor_id, day AS valid_from, profile
    FROM days
    QUALIFY profile IS DISTINCT FROM lag(profile) OVER (PARTITION BY investor_id ORDER BY day)
)
SELECT
    s.investor_id,
    valid_from,
    lead(valid_from) OVER (PARTITION BY s.investor_id ORDER BY valid_from) AS valid_to,
    s.profile[1] AS state,
    s.profile[2] AS city,
    s.profile[3] AS city_tier,
    s.profile[4] AS age_group,
    s.profile[5] AS kyc_status,
    sum(n)::BIGINT AS n_transactions
FROM days d
ASOF JOIN starts s ON d.investor_id = s.investor_id AND day >= valid_from
GROUP BY s.investor_id, valid_from, s.profile
