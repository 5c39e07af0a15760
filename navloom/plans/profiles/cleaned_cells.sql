-- Every cell of the ten cleaned tables as text, under its warehouse table and column name.
-- uses: clean_funds, clean_nav, clean_transactions, clean_performance, clean_holdings, clean_aum
-- uses: clean_benchmarks, clean_sip_industry, clean_category_flows, clean_folios
WITH cells (table_name, column_name, cell) AS (
    SELECT 'dim_fund', * FROM (
        UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM clean_funds)
        ON COLUMNS(*)
    )
    UNION ALL
    SELECT 'fact_nav', * FROM (
        UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM clean_nav)
        ON COLUMNS(*)
    )
    UNION ALL
    SELECT 'fact_transactions', * FROM (
        UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM clean_transactions)
        ON COLUMNS(*)
    )
    UNION ALL
    SELECT 'fact_performance', * FROM (
        UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM clean_performance)
        ON COLUMNS(*)
    )
    UNION ALL
    SELECT 'fact_portfolio', * FROM (
        UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM clean_holdings)
        ON COLUMNS(*)
    )
    UNION ALL
    SELECT 'fact_aum', * FROM (
        UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM clean_aum)
        ON COLUMNS(*)
    )
    UNION ALL
    SELECT 'fact_benchmark', * FROM (
        UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM clean_benchmarks)
        ON COLUMNS(*)
    )
    UNION ALL
    SELECT 'fact_sip_industry', * FROM (
        UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM clean_sip_industry)
        ON COLUMNS(*)
    )
    UNION ALL
    SELECT 'fact_category_inflows', * FROM (
        UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM clean_category_flows)
        ON COLUMNS(*)
    )
    UNION ALL
    SELECT 'fact_folio_count', * FROM (
        UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM clean_folios)
        ON COLUMNS(*)
    )
)
SELECT
    table_name,
    CASE
        WHEN column_name <> 'date' THEN column_name
        WHEN table_name = 'fact_nav' THEN 'nav_date'
        WHEN table_name = 'fact_aum' THEN 'aum_date'
        ELSE 'bench_date'
    END AS column_name,
    cell[1] AS data_type,
    cell[2] AS content
FROM cells
