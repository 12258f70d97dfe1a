-- after: trade_ticks_parsed
SELECT tick_id, traded_at, ticker, price, qty FROM ticks
