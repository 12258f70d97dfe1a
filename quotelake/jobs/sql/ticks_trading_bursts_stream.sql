-- after: trade_ticks_parsed
, marked AS (
    SELECT *, coalesce(traded_at > lag(traded_at) OVER w + INTERVAL 5 MINUTE, true) AS starts
    FROM ticks WINDOW w AS (PARTITION BY ticker ORDER BY traded_at, tick_id)
), numbered AS (
    SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY ticker ORDER BY traded_at, tick_id
                                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS burst
    FROM marked
)
SELECT ticker, min(traded_at) AS started_at, max(traded_at) AS ended_at, count(*) AS n_trades,
       CAST(coalesce(sum(qty), 0) AS BIGINT) AS volume, min(price) AS low, max(price) AS high
FROM numbered GROUP BY ticker, burst
