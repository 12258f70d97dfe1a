-- after: daily_bars_unique
SELECT ticker, avg(CAST(volume AS DOUBLE)) AS avg_volume FROM bars GROUP BY ticker
