-- uses: fund_overlap, clean_holdings
WITH RECURSIVE links AS (
    SELECT unnest([code_a, code_b]) AS here, unnest([code_b, code_a]) AS there
    FROM fund_overlap
    WHERE overlap_pct >= 40
), reachable (amfi_code, relative_code) AS (
    SELECT DISTINCT amfi_code, amfi_code FROM clean_holdings
    UNION
    SELECT amfi_code, there FROM reachable JOIN links ON here = relative_code
)
SELECT amfi_code, min(relative_code) AS group_code, count(*) AS group_size
FROM reachable
GROUP BY ALL
