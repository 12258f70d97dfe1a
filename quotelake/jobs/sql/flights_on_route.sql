-- after: flight_legs_parsed
SELECT leg_id, fl_date, carrier, origin, dest, dep_delay, arr_delay FROM accepted WHERE origin = 'JFK' AND dest = 'LAX'
