-- after: quake_events_parsed
, felt AS (
    SELECT quake_id, origin_ts, lat, lon, magnitude, power(10, 0.1238 * magnitude + 0.983) AS km,
           power(10, CASE WHEN magnitude >= 6.5 THEN 0.032 * magnitude + 2.7389 ELSE 0.5409 * magnitude - 0.547 END) AS days
    FROM quakes WHERE magnitude IS NOT NULL
), pairs AS (
    SELECT b.quake_id, a.quake_id AS main_id, a.magnitude, a.origin_ts
    FROM felt b JOIN felt a ON a.magnitude > b.magnitude AND a.origin_ts < b.origin_ts
         AND epoch_us(b.origin_ts) - epoch_us(a.origin_ts) <= a.days * 86400e6
         AND 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
             + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) <= a.km
), best AS (
    SELECT quake_id, main_id FROM pairs
    QUALIFY row_number() OVER (PARTITION BY quake_id ORDER BY magnitude DESC, origin_ts, main_id) = 1
)
SELECT f.quake_id, f.origin_ts, f.magnitude, b.main_id IS NOT NULL AS is_aftershock, b.main_id AS mainshock_id
FROM felt f LEFT JOIN best b ON b.quake_id = f.quake_id
