-- after: fund_navs_parsed
SELECT fund_code, CAST(month(nav_date) AS INTEGER) AS month, avg(nav) AS avg_nav
FROM navs WHERE nav IS NOT NULL GROUP BY fund_code, month(nav_date)
