-- after: flight_legs_parsed
SELECT 'JFK' AS origin, count(*) AS n_flights, avg(CAST(dep_delay AS DOUBLE)) AS avg_dep_delay
FROM accepted WHERE origin = 'JFK'
