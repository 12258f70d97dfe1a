-- after: fund_navs_parsed
SELECT fund_code, nav_date, nav, daily_change, pct_change FROM navs
