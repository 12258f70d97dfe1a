-- after: number_tokens
SELECT file_name, min(ivalue) AS min_value, max(ivalue) AS max_value FROM integers WHERE kind = 'delimited' GROUP BY file_name
UNION ALL
SELECT NULL, min(ivalue), max(ivalue) FROM integers WHERE kind = 'delimited' HAVING count(*) > 0
