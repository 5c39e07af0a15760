-- uses: clean_funds
SELECT
    amfi_code,
    benchmark,
    coalesce(series, 'NIFTY100') AS benchmark_used,
    series IS NULL AS is_default
FROM clean_funds
LEFT JOIN (
    -- The benchmark labels that funds state, and the closest index series for each.
    VALUES
        ('NIFTY 50 TRI', 'NIFTY50'),
        ('NIFTY 100 TRI', 'NIFTY100'),
        ('NIFTY Large Midcap 250 TRI', 'NIFTY100'),
        ('NIFTY 500 TRI', 'NIFTY500'),
        ('NIFTY Midcap 150 TRI', 'NIFTY_MIDCAP150'),
        ('NIFTY Midcap 50 TRI', 'NIFTY_MIDCAP150'),
        ('BSE 250 SmallCap TRI', 'BSE_SMALLCAP'),
        ('CRISIL Dynamic Gilt Index', 'CRISIL_GILT'),
        ('CRISIL Liquid Fund AI Index', 'CRISIL_LIQUID'),
        ('CRISIL Short Term Bond Index', 'CRISIL_LIQUID')
) AS listed (benchmark, series) USING (benchmark)
