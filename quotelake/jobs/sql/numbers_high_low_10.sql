-- after: number_tokens
SELECT 'lowest' AS which, list(ivalue ORDER BY ivalue ASC) AS "values"
FROM (SELECT ivalue FROM integers WHERE kind = 'ints' ORDER BY ivalue ASC LIMIT 10)
UNION ALL
SELECT 'highest', list(ivalue ORDER BY ivalue DESC)
FROM (SELECT ivalue FROM integers WHERE kind = 'ints' ORDER BY ivalue DESC LIMIT 10)
