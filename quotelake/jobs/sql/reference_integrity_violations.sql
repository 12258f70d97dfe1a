SELECT 'investors' AS table_name, 'duplicate_key' AS rule, investor_id, CAST(NULL AS VARCHAR) AS portfolio_id,
       count(*) AS occurrences
FROM investors WHERE investor_id IS NOT NULL GROUP BY investor_id HAVING count(*) > 1
UNION ALL
SELECT 'portfolios', 'duplicate_key', NULL, portfolio_id, count(*)
FROM portfolios WHERE portfolio_id IS NOT NULL GROUP BY portfolio_id HAVING count(*) > 1
UNION ALL
SELECT 'investor_portfolios', 'duplicate_key', investor_id, portfolio_id, count(*)
FROM investor_portfolios WHERE investor_id IS NOT NULL AND portfolio_id IS NOT NULL
GROUP BY investor_id, portfolio_id HAVING count(*) > 1
UNION ALL
SELECT 'investor_portfolios', 'missing_investor', investor_id, NULL, count(*)
FROM investor_portfolios b WHERE investor_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM investors i WHERE i.investor_id = b.investor_id)
GROUP BY investor_id
UNION ALL
SELECT 'investor_portfolios', 'missing_portfolio', NULL, portfolio_id, count(*)
FROM investor_portfolios b WHERE portfolio_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM portfolios p WHERE p.portfolio_id = b.portfolio_id)
GROUP BY portfolio_id
UNION ALL
SELECT 'holdings', 'missing_portfolio', NULL, portfolio_id, count(*)
FROM holdings h WHERE portfolio_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM portfolios p WHERE p.portfolio_id = h.portfolio_id)
GROUP BY portfolio_id
UNION ALL
SELECT 'investors', 'null_key', NULL, NULL, count(*) FROM investors WHERE investor_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'portfolios', 'null_key', NULL, NULL, count(*) FROM portfolios WHERE portfolio_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'investor_portfolios', 'null_key', investor_id, portfolio_id, count(*)
FROM investor_portfolios WHERE investor_id IS NULL OR portfolio_id IS NULL GROUP BY investor_id, portfolio_id
UNION ALL
SELECT 'holdings', 'null_key', investor_id, portfolio_id, count(*)
FROM holdings WHERE investor_id IS NULL OR portfolio_id IS NULL GROUP BY investor_id, portfolio_id
