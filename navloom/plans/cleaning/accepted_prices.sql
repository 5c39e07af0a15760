-- uses: clean_funds
SELECT amfi_code, date, nav
FROM nav_history
WHERE date IS NOT NULL AND amfi_code IN (SELECT amfi_code FROM clean_funds)
QUALIFY row_number() OVER (PARTITION BY amfi_code, date ORDER BY line_no) = 1
    AND isfinite(nav) AND nav > 0
