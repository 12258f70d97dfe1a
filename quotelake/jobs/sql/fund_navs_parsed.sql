-- Shared step (DuckDB): d-MMM-yy dates, years 69-99 in the 1900s, one row per fund and date.
WITH pieces AS (
    SELECT fund_code, nav, daily_change, pct_change,
           regexp_extract(regexp_replace(nav_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{2})$', ['d', 'm', 'y']) AS p
    FROM fund_navs
), parsed AS (
    SELECT fund_code, nav, daily_change, pct_change,
           CAST(try_strptime(p.d || '-' || p.m || '-' ||
                             CAST(CASE WHEN CAST(p.y AS INTEGER) >= 69 THEN 1900 ELSE 2000 END + CAST(p.y AS INTEGER) AS VARCHAR),
                             '%d-%b-%Y') AS DATE) AS nav_date
    FROM pieces WHERE p.y <> ''
), navs AS (
    SELECT DISTINCT ON (fund_code, nav_date) fund_code, nav_date, nav, daily_change, pct_change
    FROM parsed WHERE nav_date IS NOT NULL
)
