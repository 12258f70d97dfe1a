-- after: daily_bars_unique
SELECT ticker, avg(close) AS avg_close FROM bars WHERE year(trade_date) = 2016 GROUP BY ticker
