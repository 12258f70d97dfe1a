-- after: quake_events_parsed
SELECT CAST(row_number() OVER (ORDER BY magnitude DESC, quake_id) AS INTEGER) AS place,
       quake_id, origin_ts, lat, lon, depth_km, magnitude, agency
FROM quakes
WHERE magnitude IS NOT NULL AND lat BETWEEN 37.5 AND 39.0 AND lon BETWEEN 23.35 AND 23.55
ORDER BY magnitude DESC, quake_id LIMIT 5
