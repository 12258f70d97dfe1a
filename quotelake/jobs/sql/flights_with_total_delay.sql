-- after: flight_legs_parsed
SELECT leg_id, fl_date, carrier, origin, dest, dep_delay, arr_delay, CAST(dep_delay AS BIGINT) + arr_delay AS total_delay
FROM accepted
