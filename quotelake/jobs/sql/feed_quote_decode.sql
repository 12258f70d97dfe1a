-- after: feed_used_envelopes
SELECT topic, part_no, trade_date, CAST(i AS INTEGER) AS pos, tickers[i + 1].TICK AS ticker,
       tickers[i + 1].PRICE AS price, msg_offset, timezone('UTC', published_at) AS published_at
FROM (SELECT *, unnest(range(len(tickers))) AS i FROM used)
