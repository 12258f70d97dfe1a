-- after: fund_navs_parsed
SELECT fund_code, avg(nav) AS avg_nav, stddev_pop(nav) AS std_nav FROM navs WHERE nav IS NOT NULL GROUP BY fund_code
