-- uses: normalised_aum
SELECT * EXCLUDE (line_no)
FROM normalised_aum
QUALIFY row_number() OVER (PARTITION BY date, fund_house ORDER BY line_no) = 1
