-- after: daily_bars_unique
SELECT ticker, trade_date, open, high, low, close, volume FROM bars
WHERE trade_date IS NOT NULL AND ticker IS NOT NULL AND close IS NOT NULL
