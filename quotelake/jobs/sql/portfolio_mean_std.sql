-- after: feed_used_envelopes portfolio_valuation_steps
SELECT investor_id, portfolio_id, avg(CAST(total_value AS DOUBLE)) AS avg_value,
       stddev_samp(CAST(total_value AS DOUBLE)) AS std_value
FROM valuation GROUP BY investor_id, portfolio_id
