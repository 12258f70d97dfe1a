-- after: quake_events_parsed
SELECT CAST(year(origin_ts) AS INTEGER) AS year,
       count(*) FILTER (WHERE month(origin_ts) = 1) AS m01, count(*) FILTER (WHERE month(origin_ts) = 2) AS m02,
       count(*) FILTER (WHERE month(origin_ts) = 3) AS m03, count(*) FILTER (WHERE month(origin_ts) = 4) AS m04,
       count(*) FILTER (WHERE month(origin_ts) = 5) AS m05, count(*) FILTER (WHERE month(origin_ts) = 6) AS m06,
       count(*) FILTER (WHERE month(origin_ts) = 7) AS m07, count(*) FILTER (WHERE month(origin_ts) = 8) AS m08,
       count(*) FILTER (WHERE month(origin_ts) = 9) AS m09, count(*) FILTER (WHERE month(origin_ts) = 10) AS m10,
       count(*) FILTER (WHERE month(origin_ts) = 11) AS m11, count(*) FILTER (WHERE month(origin_ts) = 12) AS m12,
       count(*) AS total
FROM quakes GROUP BY year(origin_ts)
