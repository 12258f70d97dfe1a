-- after: feed_used_envelopes
SELECT topic, trade_date, CAST(1 - max(part_no) AS INTEGER) AS missing_part_no
FROM used WHERE part_no IN (0, 1)
GROUP BY topic, trade_date HAVING count(DISTINCT part_no) = 1
