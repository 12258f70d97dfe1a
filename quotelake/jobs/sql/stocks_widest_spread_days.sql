-- after: daily_bars_unique
, spreads AS (
    SELECT ticker, trade_date, CAST(round(CAST(CAST(high - low AS VARCHAR) AS DECIMAL(38,12)), 2) AS DOUBLE) AS spread
    FROM bars WHERE high IS NOT NULL AND low IS NOT NULL
)
SELECT ticker, trade_date, spread FROM spreads s
WHERE spread = (SELECT max(spread) FROM spreads m WHERE m.ticker = s.ticker)
