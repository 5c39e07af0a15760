-- uses: type_spellings
SELECT
    nullif(investor_id, '') AS investor_id,
    transaction_date,
    amfi_code,
    normal_form AS transaction_type,
    if(isfinite(amount_inr), amount_inr, NULL) AS amount_inr,
    nullif(state, '') AS state,
    nullif(city, '') AS city,
    nullif(city_tier, '') AS city_tier,
    nullif(age_group, '') AS age_group,
    nullif(gender, '') AS gender,
    if(isfinite(annual_income_lakh), annual_income_lakh, NULL) AS annual_income_lakh,
    nullif(payment_mode, '') AS payment_mode,
    nullif(kyc_status, '') AS kyc_status
FROM investor_transactions
LEFT JOIN type_spellings ON transaction_type = spelling
