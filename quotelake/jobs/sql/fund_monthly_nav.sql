-- after: fund_navs_parsed
SELECT fund_code, strftime(nav_date, '%Y-%m') AS month, avg(nav) AS avg_nav
FROM navs WHERE nav IS NOT NULL GROUP BY fund_code, strftime(nav_date, '%Y-%m')
