-- Shared steps of the two report statements (DuckDB): the five sections of every portfolio in `pairs`.
, reported AS (
    SELECT v.* FROM valuation v JOIN (SELECT DISTINCT investor_id, portfolio_id FROM pairs) p
        ON v.investor_id = p.investor_id AND v.portfolio_id = p.portfolio_id
), sections AS (
    SELECT investor_id, portfolio_id, 'change_extremes' AS section, CAST(NULL AS VARCHAR) AS period,
           CAST(max(daily_change) AS DOUBLE) AS max_daily_change, CAST(min(daily_change) AS DOUBLE) AS min_daily_change,
           CAST(max(percentage_change) AS DOUBLE) AS max_pct_change, CAST(min(percentage_change) AS DOUBLE) AS min_pct_change,
           CAST(NULL AS DOUBLE) AS avg_value, CAST(NULL AS DOUBLE) AS std_value
    FROM reported GROUP BY investor_id, portfolio_id
    UNION ALL
    SELECT investor_id, portfolio_id, 'yearly_extremes', lpad(CAST(year(trade_date) AS VARCHAR), 4, '0'),
           CAST(max(daily_change) AS DOUBLE), CAST(min(daily_change) AS DOUBLE),
           CAST(max(percentage_change) AS DOUBLE), CAST(min(percentage_change) AS DOUBLE), NULL, NULL
    FROM reported GROUP BY investor_id, portfolio_id, year(trade_date)
    UNION ALL
    SELECT investor_id, portfolio_id, 'mean_std', NULL, NULL, NULL, NULL, NULL,
           avg(CAST(total_value AS DOUBLE)), stddev_samp(CAST(total_value AS DOUBLE))
    FROM reported GROUP BY investor_id, portfolio_id
    UNION ALL
    SELECT investor_id, portfolio_id, 'yearly_mean_std', lpad(CAST(year(trade_date) AS VARCHAR), 4, '0'), NULL, NULL, NULL, NULL,
           avg(CAST(total_value AS DOUBLE)), stddev_samp(CAST(total_value AS DOUBLE))
    FROM reported WHERE year(trade_date) BETWEEN 2000 AND 2002 GROUP BY investor_id, portfolio_id, year(trade_date)
    UNION ALL
    SELECT investor_id, portfolio_id, 'monthly_avg', strftime(trade_date, '%Y-%m'), NULL, NULL, NULL, NULL,
           avg(CAST(total_value AS DOUBLE)), NULL
    FROM reported GROUP BY investor_id, portfolio_id, strftime(trade_date, '%Y-%m')
)
