-- Shared first steps of every feed statement (DuckDB): the used envelope of each
-- topic, partition and day. A value is decoded once, and once more when that gives a
-- JSON string; usable means a non-empty tickers list whose first element has a day.
WITH decoded AS (
    SELECT topic, part_no, msg_offset, published_at,
           CASE WHEN json_valid(msg_value) THEN
                CASE WHEN json_type(msg_value) = 'VARCHAR' THEN msg_value ->> '$' ELSE msg_value END
           END AS body
    FROM feed_messages
), envelopes AS (
    SELECT topic, part_no, msg_offset, published_at,
           CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN
                from_json(body, '{"tickers":[{"TICK":"VARCHAR","PRICE":"DECIMAL(18,2)","TS":"DATE"}]}').tickers
           END AS tickers
    FROM decoded
), usable AS (
    SELECT topic, part_no, msg_offset, published_at, tickers, tickers[1].TS AS trade_date
    FROM envelopes
    WHERE tickers IS NOT NULL AND len(tickers) > 0 AND tickers[1].TS IS NOT NULL
), used AS (
    SELECT topic, part_no, trade_date, min(msg_offset) AS msg_offset,
           arg_min(tickers, msg_offset) AS tickers, arg_min(published_at, msg_offset) AS published_at
    FROM usable
    GROUP BY topic, part_no, trade_date
)
