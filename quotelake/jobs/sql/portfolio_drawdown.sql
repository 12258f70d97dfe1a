-- after: feed_used_envelopes portfolio_valuation_steps
, peaks AS (
    SELECT *, max(total_value) OVER (PARTITION BY investor_id, portfolio_id ORDER BY trade_date) AS peak FROM valuation
), falls AS (
    SELECT *, CASE WHEN peak > 0 THEN (CAST(peak AS DOUBLE) - CAST(total_value AS DOUBLE)) / CAST(peak AS DOUBLE) * 100 ELSE 0 END AS pct
    FROM peaks
), worst AS (
    SELECT * FROM falls
    QUALIFY row_number() OVER (PARTITION BY investor_id, portfolio_id ORDER BY pct DESC, trade_date) = 1
)
SELECT investor_id, portfolio_id, pct AS max_drawdown_pct,
       CASE WHEN pct > 0 THEN (SELECT max(v.trade_date) FROM valuation v
            WHERE v.investor_id = w.investor_id AND v.portfolio_id = w.portfolio_id
              AND v.trade_date < w.trade_date AND v.total_value = w.peak) END AS peak_date,
       CASE WHEN pct > 0 THEN peak END AS peak_value,
       CASE WHEN pct > 0 THEN trade_date END AS trough_date,
       CASE WHEN pct > 0 THEN total_value END AS trough_value,
       CASE WHEN pct > 0 THEN (SELECT min(v.trade_date) FROM valuation v
            WHERE v.investor_id = w.investor_id AND v.portfolio_id = w.portfolio_id
              AND v.trade_date > w.trade_date AND v.total_value >= w.peak) END AS recovery_date
FROM worst w
