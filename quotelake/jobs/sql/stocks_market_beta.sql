-- after: daily_bars_unique
, closes AS (
    SELECT ticker, trade_date, CASE WHEN close > 0 AND isfinite(close) THEN close END AS close
    FROM bars WHERE trade_date IS NOT NULL AND ticker IS NOT NULL AND close IS NOT NULL
), moves AS (
    SELECT ticker, trade_date, close / lag(close) OVER (PARTITION BY ticker ORDER BY trade_date) - 1 AS ret FROM closes
), returns AS (
    SELECT ticker, trade_date, ret, avg(ret) OVER (PARTITION BY trade_date) AS market FROM moves WHERE ret IS NOT NULL
), sums AS (
    SELECT ticker, count(*) AS n_returns, avg(ret) AS r, avg(market) AS m, covar_samp(ret, market) AS cov,
           var_samp(market) AS vm, var_samp(ret) AS vr
    FROM returns GROUP BY ticker
)
SELECT ticker, n_returns, cov / nullif(vm, 0) AS beta, r - cov / nullif(vm, 0) * m AS alpha,
       cov * cov / nullif(vm * vr, 0) AS r_squared
FROM sums
