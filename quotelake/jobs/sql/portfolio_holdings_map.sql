SELECT investor_id, portfolio_id, map_from_entries(list({'k': ticker, 'v': quantity} ORDER BY ticker)) AS holdings,
       CAST(count(*) AS INTEGER) AS n_holdings
FROM (SELECT DISTINCT investor_id, portfolio_id, ticker, quantity FROM holdings)
GROUP BY investor_id, portfolio_id
