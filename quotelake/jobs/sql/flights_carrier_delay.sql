-- after: flight_legs_parsed
SELECT 'AA' AS carrier, count(*) AS n_flights, avg(CAST(dep_delay AS DOUBLE) + arr_delay) AS avg_total_delay
FROM accepted WHERE carrier = 'AA'
