-- after: fund_navs_parsed
SELECT fund_code, max(daily_change) AS max_daily_change, min(daily_change) AS min_daily_change,
       max(pct_change) AS max_pct_change, min(pct_change) AS min_pct_change
FROM navs GROUP BY fund_code
