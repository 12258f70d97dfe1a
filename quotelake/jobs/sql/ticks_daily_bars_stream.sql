-- after: trade_ticks_parsed
SELECT CAST(traded_at AS DATE) AS trade_date, arg_min(price, (traded_at, tick_id)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (traded_at, tick_id)) AS close, CAST(coalesce(sum(qty), 0) AS BIGINT) AS volume, ticker
FROM ticks GROUP BY ticker, CAST(traded_at AS DATE)
