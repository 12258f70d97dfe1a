-- after: quake_events_parsed
SELECT CAST(row_number() OVER (ORDER BY magnitude DESC, quake_id) AS INTEGER) AS place, quake_id, origin_ts,
       CAST(origin_ts AS DATE) AS origin_date, magnitude
FROM quakes WHERE magnitude IS NOT NULL ORDER BY magnitude DESC, quake_id LIMIT 10
