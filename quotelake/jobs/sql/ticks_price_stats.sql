-- after: trade_ticks_parsed
, stats AS (SELECT ticker, max(price) AS mx, min(price) AS mn, avg(price) AS mean FROM ticks GROUP BY ticker)
SELECT ticker,
       CAST(round(CAST(CAST(mx AS VARCHAR) AS DECIMAL(38,12)), 2) AS DOUBLE) AS max_price,
       CAST(round(CAST(CAST(mn AS VARCHAR) AS DECIMAL(38,12)), 2) AS DOUBLE) AS min_price,
       CAST(round(CAST(CAST(mean AS VARCHAR) AS DECIMAL(38,12)), 2) AS DOUBLE) AS avg_price,
       CASE WHEN mean <> 0 THEN CAST(round(CAST(CAST((mx - mn) / mean * 100 AS VARCHAR) AS DECIMAL(38,12)), 2) AS DOUBLE) END
           AS spread_pct
FROM stats
