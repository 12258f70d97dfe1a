-- after: daily_bars_unique
SELECT CAST(month(trade_date) AS INTEGER) AS month, avg(CAST(volume AS DOUBLE)) AS avg_volume FROM bars GROUP BY month(trade_date)
