-- Shared step (DuckDB): each (ticker, trade_date) once.
WITH bars AS (
    SELECT DISTINCT ON (ticker, trade_date) ticker, trade_date, open, high, low, close, volume FROM daily_bars
)
