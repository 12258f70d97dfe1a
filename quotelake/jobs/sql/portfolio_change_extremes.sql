-- after: feed_used_envelopes portfolio_valuation_steps
SELECT investor_id, portfolio_id, max(daily_change) AS max_daily_change, min(daily_change) AS min_daily_change,
       max(percentage_change) AS max_pct_change, min(percentage_change) AS min_pct_change
FROM valuation GROUP BY investor_id, portfolio_id
