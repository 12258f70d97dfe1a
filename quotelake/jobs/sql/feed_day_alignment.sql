-- after: feed_used_envelopes
SELECT topic, trade_date,
       max(CASE WHEN part_no = 0 THEN msg_offset END) AS offset_0,
       max(CASE WHEN part_no = 1 THEN msg_offset END) AS offset_1,
       CAST(sum(len(tickers)) AS INTEGER) AS n_quotes
FROM used WHERE part_no IN (0, 1)
GROUP BY topic, trade_date HAVING count(DISTINCT part_no) = 2
