-- uses: clean_aum
SELECT
    row_number() OVER (ORDER BY aum_lakh_crore DESC, fund_house)::INT AS place,
    fund_house,
    date AS aum_date,
    aum_lakh_crore
FROM clean_aum
WHERE date = (SELECT max(date) FROM clean_aum)
QUALIFY place <= 3
