-- Shared step (DuckDB): JSON lines with a string TICK and a numeric (or numeric-string) PRICE, each tick once.
WITH typed AS (
    SELECT tick_id, traded_at, line,
           CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN json_type(line, '$.TICK') END AS tick_t,
           CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN json_type(line, '$.PRICE') END AS price_t,
           CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN json_type(line, '$.QTY') END AS qty_t
    FROM trade_ticks
), parsed AS (
    SELECT tick_id, timezone('UTC', traded_at) AS traded_at, line ->> '$.TICK' AS ticker,
           CASE WHEN price_t IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(line ->> '$.PRICE' AS DOUBLE)
                WHEN price_t = 'VARCHAR'
                     AND regexp_full_match(regexp_replace(line ->> '$.PRICE', '^\s+|\s+$', '', 'g'),
                                           '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(regexp_replace(line ->> '$.PRICE', '^\s+|\s+$', '', 'g') AS DOUBLE) END AS price,
           CASE WHEN qty_t IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(line ->> '$.QTY' AS BIGINT) END AS qty,
           tick_t
    FROM typed
), ticks AS (
    SELECT DISTINCT ON (tick_id) tick_id, traded_at, ticker, price, qty
    FROM parsed WHERE tick_t = 'VARCHAR' AND price IS NOT NULL
)
