-- after: flight_legs_parsed
SELECT fl_date, count(*) AS n_flights FROM accepted WHERE origin = 'JFK' AND dest = 'LAX' GROUP BY fl_date
