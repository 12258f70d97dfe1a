-- after: feed_used_envelopes
SELECT topic, part_no, trade_date,
       list({'TICK': q.TICK, 'PRICE': q.PRICE, 'TS': trade_date} ORDER BY q.TICK ASC NULLS FIRST, q.PRICE ASC NULLS FIRST)
           AS tickers
FROM (SELECT topic, part_no, trade_date, unnest(tickers) AS q FROM used)
GROUP BY topic, part_no, trade_date
