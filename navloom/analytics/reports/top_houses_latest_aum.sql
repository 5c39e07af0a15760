-- The largest fund houses among those that reported on the latest reporting date.
SELECT row_number() OVER (ORDER BY aum_lakh_crore DESC, fund_house NULLS LAST) AS place, *
FROM (
    SELECT fund_house, aum_date, aum_lakh_crore
    FROM fact_aum
    WHERE aum_date = (SELECT max(aum_date) FROM fact_aum)
    ORDER BY aum_lakh_crore DESC, fund_house NULLS LAST
    LIMIT :top_n
)
