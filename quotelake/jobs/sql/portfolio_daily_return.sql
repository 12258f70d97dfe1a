-- after: feed_used_envelopes portfolio_valuation_steps
SELECT investor_id, portfolio_id, trade_date, CAST(total AS DOUBLE) AS total_value,
       CAST(total - change AS DOUBLE) AS previous_value, CAST(change AS DOUBLE) AS daily_change,
       CASE WHEN total - change <> 0 THEN CAST(change AS DOUBLE) / CAST(total - change AS DOUBLE) * 100 END AS return_pct
FROM changes
