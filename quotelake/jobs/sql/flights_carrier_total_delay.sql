-- after: flight_legs_parsed
SELECT carrier, CAST(sum(CAST(dep_delay AS BIGINT) + arr_delay) AS BIGINT) AS total_delay
FROM accepted GROUP BY carrier ORDER BY total_delay DESC, carrier ASC LIMIT 1
