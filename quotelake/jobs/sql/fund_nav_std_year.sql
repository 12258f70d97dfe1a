-- after: fund_navs_parsed
SELECT fund_code, stddev_pop(nav) AS std_nav FROM navs WHERE nav IS NOT NULL AND year(nav_date) = 2020 GROUP BY fund_code
