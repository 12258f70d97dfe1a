SELECT 'investors' AS table_name, CAST(count(DISTINCT investor_id) AS BIGINT) AS row_count FROM investors
UNION ALL
SELECT 'portfolios', CAST(count(DISTINCT portfolio_id) AS BIGINT) FROM portfolios
UNION ALL
SELECT 'investor_portfolios', CAST(count(*) AS BIGINT)
FROM (SELECT DISTINCT investor_id, portfolio_id FROM investor_portfolios b
      WHERE EXISTS (SELECT 1 FROM investors i WHERE i.investor_id = b.investor_id)
        AND EXISTS (SELECT 1 FROM portfolios p WHERE p.portfolio_id = b.portfolio_id))
UNION ALL
SELECT 'holdings', CAST(count(*) AS BIGINT) FROM holdings
UNION ALL
SELECT 'valuation_history', CAST(0 AS BIGINT)
