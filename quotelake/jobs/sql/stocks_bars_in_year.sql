-- after: daily_bars_unique
SELECT ticker, trade_date, open, high, low, close, volume FROM bars WHERE year(trade_date) = 2016
