-- after: number_tokens
SELECT CAST(row_number() OVER (ORDER BY abs(value), value, CAST(value AS VARCHAR)) AS INTEGER) AS place, value
FROM tokens WHERE contains(file_name, '/floats/') AND value IS NOT NULL
ORDER BY abs(value), value, CAST(value AS VARCHAR) LIMIT 10
