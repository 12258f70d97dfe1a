-- after: feed_used_envelopes
SELECT topic, part_no, msg_offset, trade_date, timezone('UTC', published_at) AS published_at,
       CAST(latest_before - trade_date AS INTEGER) AS days_late
FROM (SELECT *, max(trade_date) OVER (PARTITION BY topic, part_no ORDER BY msg_offset
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
      FROM used)
WHERE latest_before > trade_date
