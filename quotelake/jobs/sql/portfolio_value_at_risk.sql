-- after: feed_used_envelopes portfolio_valuation_steps
, returns AS (
    SELECT investor_id, portfolio_id, trade_date,
           CASE WHEN total - change <> 0 THEN CAST(change AS DOUBLE) / CAST(total - change AS DOUBLE) * 100 END AS return_pct,
           row_number() OVER (PARTITION BY investor_id, portfolio_id ORDER BY trade_date) AS day_no
    FROM changes
), kept AS (
    SELECT investor_id, portfolio_id, trade_date, return_pct FROM returns WHERE day_no > 1 AND return_pct IS NOT NULL
), past AS (
    SELECT *, list_sort(list(return_pct) OVER (PARTITION BY investor_id, portfolio_id ORDER BY trade_date
                                               ROWS BETWEEN 250 PRECEDING AND 1 PRECEDING)) AS history
    FROM kept
), placed AS (
    SELECT *, history[CAST(ceil(len(history) / 20.0) AS INTEGER)] AS var_pct FROM past WHERE len(history) >= 20
)
SELECT investor_id, portfolio_id, trade_date, return_pct, CAST(len(history) AS INTEGER) AS history_days, var_pct,
       return_pct < var_pct AS breached
FROM placed
