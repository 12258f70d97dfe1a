-- Shared step (DuckDB): month-first times as UTC timestamps, each quake once.
WITH parsed AS (
    SELECT DISTINCT ON (quake_id) quake_id,
           try_strptime(regexp_replace(origin_time, '^\s+|\s+$', '', 'g'), '%m/%d/%Y %H:%M') AS origin_ts,
           lat, lon, depth_km, magnitude, agency
    FROM quake_events
), quakes AS (
    SELECT * FROM parsed WHERE origin_ts IS NOT NULL
)
