-- after: feed_used_envelopes portfolio_valuation_steps
SELECT investor_id, portfolio_id, CAST(year(trade_date) AS INTEGER) AS year, avg(CAST(total_value AS DOUBLE)) AS avg_value,
       stddev_samp(CAST(total_value AS DOUBLE)) AS std_value
FROM valuation WHERE year(trade_date) BETWEEN 2000 AND 2002
GROUP BY investor_id, portfolio_id, year(trade_date)
