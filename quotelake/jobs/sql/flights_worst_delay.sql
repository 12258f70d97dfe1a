-- after: flight_legs_parsed
SELECT carrier, leg_id, CAST(dep_delay AS BIGINT) + arr_delay AS total_delay
FROM accepted ORDER BY total_delay DESC, leg_id ASC LIMIT 1
