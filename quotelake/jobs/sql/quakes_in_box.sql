-- after: quake_events_parsed
SELECT quake_id, origin_ts, lat, lon, depth_km, magnitude, agency FROM quakes
WHERE lat BETWEEN 37.5 AND 39.0 AND lon BETWEEN 23.35 AND 23.55
