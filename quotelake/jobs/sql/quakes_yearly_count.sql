-- after: quake_events_parsed
SELECT CAST(year(origin_ts) AS INTEGER) AS year, count(*) AS num_earthquakes, max(magnitude) AS max_magnitude
FROM quakes WHERE year(origin_ts) >= 2000 GROUP BY year(origin_ts)
