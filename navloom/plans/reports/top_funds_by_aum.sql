-- uses: clean_performance
SELECT
    row_number() OVER (ORDER BY aum_crore DESC, amfi_code, scheme_name, fund_house)::INT AS place,
    amfi_code,
    scheme_name,
    fund_house,
    aum_crore
FROM clean_performance
QUALIFY place <= 5
