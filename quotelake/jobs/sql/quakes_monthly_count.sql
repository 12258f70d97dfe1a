-- after: quake_events_parsed
SELECT strftime(origin_ts, '%Y-%m') AS month, count(*) AS n_quakes
FROM quakes WHERE year(origin_ts) >= 2010 GROUP BY strftime(origin_ts, '%Y-%m')
