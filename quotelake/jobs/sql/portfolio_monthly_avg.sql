-- after: feed_used_envelopes portfolio_valuation_steps
SELECT investor_id, portfolio_id, strftime(trade_date, '%Y-%m') AS month, avg(CAST(total_value AS DOUBLE)) AS avg_value
FROM valuation GROUP BY investor_id, portfolio_id, strftime(trade_date, '%Y-%m')
