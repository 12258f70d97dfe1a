-- after: flight_legs_parsed
SELECT carrier, count(*) AS n_flights, CAST(sum(CAST(dep_delay AS BIGINT) + arr_delay) AS BIGINT) AS total_delay
FROM accepted GROUP BY carrier
