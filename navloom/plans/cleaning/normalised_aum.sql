SELECT
    line_no,
    date,
    nullif(regexp_replace(fund_house, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '')
        AS fund_house,
    if(isfinite(aum_lakh_crore), aum_lakh_crore, NULL) AS aum_lakh_crore,
    if(isfinite(aum_crore), aum_crore, NULL) AS aum_crore,
    num_schemes
FROM house_aum
