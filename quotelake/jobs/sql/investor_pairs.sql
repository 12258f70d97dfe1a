-- Shared step (DuckDB): distinct ownership pairs whose investor and portfolio exist.
, pairs AS (
    SELECT DISTINCT b.investor_id, b.portfolio_id
    FROM investor_portfolios b
    WHERE EXISTS (SELECT 1 FROM investors i WHERE i.investor_id = b.investor_id)
      AND EXISTS (SELECT 1 FROM portfolios p WHERE p.portfolio_id = b.portfolio_id)
)
