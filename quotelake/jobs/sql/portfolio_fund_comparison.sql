-- after: feed_used_envelopes portfolio_valuation_steps fund_navs_steps
, chosen AS (
    SELECT p.fund_code
    FROM prices p LEFT JOIN (SELECT DISTINCT trade_date FROM valuation) v ON v.trade_date = p.nav_date
    GROUP BY p.fund_code ORDER BY count(v.trade_date) DESC, p.fund_code LIMIT 1
), fund AS (
    SELECT p.* FROM prices p JOIN chosen c ON p.fund_code = c.fund_code
), priced AS (
    SELECT v.investor_id, v.portfolio_id, v.trade_date, v.total_value, (SELECT fund_code FROM chosen) AS fund_code,
           (SELECT max(f.nav_date) FROM fund f WHERE f.nav_date <= v.trade_date) AS nav_date
    FROM valuation v
), found AS (
    SELECT p.*, f.nav FROM priced p LEFT JOIN fund f ON f.nav_date = p.nav_date
), bases AS (
    SELECT investor_id, portfolio_id, min(trade_date) AS base_date, arg_min(total_value, trade_date) AS base_value,
           arg_min(nav, trade_date) AS base_nav
    FROM found WHERE nav IS NOT NULL AND total_value > 0 GROUP BY investor_id, portfolio_id
), grown AS (
    SELECT f.*, CASE WHEN f.trade_date >= b.base_date THEN (CAST(f.total_value AS DOUBLE) / CAST(b.base_value AS DOUBLE) - 1) * 100 END AS own,
           CASE WHEN f.trade_date >= b.base_date THEN (f.nav / b.base_nav - 1) * 100 END AS fund_growth
    FROM found f LEFT JOIN bases b ON b.investor_id = f.investor_id AND b.portfolio_id = f.portfolio_id
)
SELECT investor_id, portfolio_id, trade_date, total_value, fund_code, nav_date, nav, own AS portfolio_growth_pct,
       fund_growth AS fund_growth_pct, own - fund_growth AS excess_pct
FROM grown
