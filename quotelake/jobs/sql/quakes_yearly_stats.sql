-- after: quake_events_parsed
SELECT CAST(year(origin_ts) AS INTEGER) AS year, min(magnitude) AS min_magnitude, max(magnitude) AS max_magnitude,
       CAST(round(CAST(CAST(avg(magnitude) AS VARCHAR) AS DECIMAL(38,12)), 2) AS DOUBLE) AS avg_magnitude
FROM quakes WHERE magnitude IS NOT NULL AND year(origin_ts) BETWEEN 2010 AND 2020 GROUP BY year(origin_ts)
