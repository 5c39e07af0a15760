-- The largest funds by supplied assets under management.
SELECT
    row_number() OVER (
        ORDER BY aum_crore DESC, amfi_code, scheme_name NULLS LAST, fund_house NULLS LAST
    ) AS place,
    *
FROM (
    SELECT amfi_code, scheme_name, fund_house, aum_crore
    FROM fact_performance
    ORDER BY aum_crore DESC, amfi_code, scheme_name NULLS LAST, fund_house NULLS LAST
    LIMIT :top_n
)
