SELECT
    nullif(month, '') AS month,
    if(isfinite(total_folios_crore), total_folios_crore, NULL) AS total_folios_crore,
    if(isfinite(equity_folios_crore), equity_folios_crore, NULL) AS equity_folios_crore,
    if(isfinite(debt_folios_crore), debt_folios_crore, NULL) AS debt_folios_crore,
    if(isfinite(hybrid_folios_crore), hybrid_folios_crore, NULL) AS hybrid_folios_crore,
    if(isfinite(others_folios_crore), others_folios_crore, NULL) AS others_folios_crore
FROM industry_folio_count
