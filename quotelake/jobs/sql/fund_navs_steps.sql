-- Shared step (DuckDB), after other steps: usable fund prices, the largest for each fund and day.
, nav_pieces AS (
    SELECT fund_code, nav,
           regexp_extract(regexp_replace(nav_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{2})$', ['d', 'm', 'y']) AS p
    FROM fund_navs
), nav_days AS (
    SELECT fund_code, nav,
           CAST(try_strptime(p.d || '-' || p.m || '-' ||
                             CAST(CASE WHEN CAST(p.y AS INTEGER) >= 69 THEN 1900 ELSE 2000 END + CAST(p.y AS INTEGER) AS VARCHAR),
                             '%d-%b-%Y') AS DATE) AS nav_date
    FROM nav_pieces WHERE p.y <> ''
), prices AS (
    SELECT fund_code, nav_date, max(nav) AS nav FROM nav_days
    WHERE nav_date IS NOT NULL AND nav > 0 AND isfinite(nav) GROUP BY fund_code, nav_date
)
