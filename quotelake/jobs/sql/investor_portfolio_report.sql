-- after: feed_used_envelopes portfolio_valuation_steps investor_pairs portfolio_report_sections
SELECT s.* FROM sections s WHERE s.investor_id = 'Inv3'
