-- after: quake_events_parsed
SELECT quake_id, origin_ts, lat, lon, depth_km, magnitude, agency FROM quakes
