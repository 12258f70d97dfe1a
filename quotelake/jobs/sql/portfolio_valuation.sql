-- after: feed_used_envelopes portfolio_valuation_steps
SELECT * FROM valuation
