-- after: feed_used_envelopes portfolio_valuation_steps investor_pairs portfolio_report_sections
SELECT * FROM sections
