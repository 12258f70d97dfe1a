-- after: feed_used_envelopes portfolio_valuation_steps
, held AS (
    SELECT h.investor_id, h.portfolio_id, q.trade_date, q.ticker, sum(q.price * h.quantity) AS value
    FROM quotes q JOIN holdings h ON q.ticker = h.ticker
    GROUP BY h.investor_id, h.portfolio_id, q.trade_date, q.ticker
), days AS (
    SELECT investor_id, portfolio_id, trade_date, sum(value) AS total,
           lag(trade_date) OVER (PARTITION BY investor_id, portfolio_id ORDER BY trade_date) AS previous_date
    FROM held GROUP BY investor_id, portfolio_id, trade_date
), listed AS (
    SELECT DISTINCT d.investor_id, d.portfolio_id, d.trade_date, d.previous_date, d.total, h.ticker
    FROM days d JOIN held h ON h.investor_id = d.investor_id AND h.portfolio_id = d.portfolio_id
         AND (h.trade_date = d.trade_date OR h.trade_date = d.previous_date)
), valued AS (
    SELECT l.*, t.value AS position_value, p.value AS previous_value,
           CASE WHEN l.previous_date IS NULL THEN 0 ELSE coalesce(t.value, 0) - coalesce(p.value, 0) END AS contribution
    FROM listed l
    LEFT JOIN held t ON t.investor_id = l.investor_id AND t.portfolio_id = l.portfolio_id
         AND t.trade_date = l.trade_date AND t.ticker = l.ticker
    LEFT JOIN held p ON p.investor_id = l.investor_id AND p.portfolio_id = l.portfolio_id
         AND p.trade_date = l.previous_date AND p.ticker = l.ticker
)
SELECT investor_id, portfolio_id, trade_date, ticker, CAST(position_value AS DECIMAL(38,2)) AS position_value,
       CAST(previous_value AS DECIMAL(38,2)) AS previous_value, CAST(contribution AS DECIMAL(38,2)) AS contribution,
       CASE WHEN total <> 0 THEN CAST(contribution AS DOUBLE) / CAST(total AS DOUBLE) * 100 END AS contribution_pct
FROM valued
