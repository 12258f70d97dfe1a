-- after: quake_events_parsed
SELECT min(magnitude) AS min_value, max(magnitude) AS max_value, avg(magnitude) AS avg_value
FROM quakes WHERE magnitude IS NOT NULL
