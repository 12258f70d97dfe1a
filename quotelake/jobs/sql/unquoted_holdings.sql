-- after: feed_used_envelopes
SELECT h.investor_id, h.portfolio_id, h.ticker, h.quantity
FROM holdings h
WHERE NOT EXISTS (SELECT 1 FROM (SELECT unnest(tickers) AS q FROM usable) u WHERE u.q.TICK = h.ticker)
