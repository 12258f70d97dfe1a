-- after: feed_used_envelopes
, judged AS (
    SELECT topic, part_no, trade_date, coalesce(max(trade_date) OVER (PARTITION BY topic, part_no ORDER BY msg_offset
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > trade_date, false) AS late,
           len(list_filter(tickers, lambda q: q.PRICE IS NULL)) AS unpriced
    FROM used WHERE part_no IN (0, 1)
), calendar AS (
    SELECT topic, CAST(unnest(generate_series(min(trade_date), max(trade_date), INTERVAL 1 DAY)) AS DATE) AS trade_date
    FROM judged GROUP BY topic
), days AS (
    SELECT c.topic, p.part_no, c.trade_date,
           isodow(c.trade_date) < 6 AND c.trade_date NOT IN (SELECT holiday FROM market_holidays) AS expected
    FROM calendar c, (SELECT unnest([0, 1]) AS part_no) p
)
SELECT d.topic, CAST(d.part_no AS INTEGER) AS part_no, strftime(d.trade_date, '%Y-%m') AS month,
       count(*) FILTER (d.expected) AS expected_days, count(*) FILTER (d.expected AND j.topic IS NULL) AS missing_days,
       count(*) FILTER (NOT d.expected AND j.topic IS NOT NULL) AS extra_days, count(*) FILTER (j.late) AS late_days,
       CAST(coalesce(sum(j.unpriced), 0) AS BIGINT) AS unpriced_quotes
FROM days d LEFT JOIN judged j ON j.topic = d.topic AND j.part_no = d.part_no AND j.trade_date = d.trade_date
GROUP BY ALL
