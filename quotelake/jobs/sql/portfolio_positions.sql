-- after: feed_used_envelopes portfolio_valuation_steps
SELECT h.investor_id, h.portfolio_id, q.trade_date, CAST(q.part_no AS INTEGER) AS part_no, q.ticker, q.price,
       h.quantity, CAST(q.price * h.quantity AS DECIMAL(29,2)) AS position_value
FROM quotes q JOIN holdings h ON q.ticker = h.ticker
