-- Shared steps after the used envelopes (DuckDB): complete days, their quotes, exact totals,
-- changes, and the valuation at stored precision.
, complete AS (
    SELECT topic, trade_date FROM used WHERE part_no IN (0, 1)
    GROUP BY topic, trade_date HAVING count(DISTINCT part_no) = 2
), quotes AS (
    SELECT topic, trade_date, part_no, q.TICK AS ticker, q.PRICE AS price
    FROM (SELECT u.topic, u.trade_date, u.part_no, unnest(u.tickers) AS q
          FROM used u JOIN complete c ON u.topic = c.topic AND u.trade_date = c.trade_date
          WHERE u.part_no IN (0, 1))
    WHERE q.PRICE IS NOT NULL AND q.TICK IS NOT NULL
), totals AS (
    SELECT h.investor_id, h.portfolio_id, q.trade_date, sum(q.price * h.quantity) AS total
    FROM quotes q JOIN holdings h ON q.ticker = h.ticker
    GROUP BY h.investor_id, h.portfolio_id, q.trade_date
), changes AS (
    SELECT *, total - coalesce(lag(total) OVER (PARTITION BY investor_id, portfolio_id ORDER BY trade_date), total) AS change
    FROM totals
), valuation AS (
    SELECT investor_id, portfolio_id, trade_date,
           CAST(total AS DECIMAL(20,1)) AS total_value,
           CAST(change AS DECIMAL(20,1)) AS daily_change,
           CAST(CASE WHEN total <> 0 THEN CAST(change AS DOUBLE) * 100 / CAST(total AS DOUBLE) END AS DECIMAL(20,5))
               AS percentage_change
    FROM changes
)
