-- after: flight_legs_parsed
SELECT fl_date, CAST(sum(CAST(dep_delay AS BIGINT) + arr_delay) AS BIGINT) AS total_delay
FROM accepted GROUP BY fl_date
