-- after: daily_bars_unique
SELECT ticker, trade_date, volume FROM bars b
WHERE volume = (SELECT max(volume) FROM bars m WHERE m.ticker = b.ticker)
