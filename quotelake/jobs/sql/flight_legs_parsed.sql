-- Shared step (DuckDB): each leg once, delays as integers (empty is 0), unreadable delays rejected.
WITH legs AS (
    SELECT DISTINCT ON (leg_id) leg_id, fl_date, carrier, origin, dest,
           regexp_replace(coalesce(dep_delay, ''), '^\s+|\s+$', '', 'g') AS dep_text,
           regexp_replace(coalesce(arr_delay, ''), '^\s+|\s+$', '', 'g') AS arr_text
    FROM flight_legs
), parsed AS (
    SELECT leg_id, fl_date, carrier, origin, dest,
           CASE WHEN dep_text = '' THEN 0 WHEN regexp_full_match(dep_text, '[+-]?[0-9]+') THEN TRY_CAST(dep_text AS INTEGER) END AS dep_delay,
           CASE WHEN arr_text = '' THEN 0 WHEN regexp_full_match(arr_text, '[+-]?[0-9]+') THEN TRY_CAST(arr_text AS INTEGER) END AS arr_delay
    FROM legs
), accepted AS (
    SELECT * FROM parsed WHERE dep_delay IS NOT NULL AND arr_delay IS NOT NULL
)
