-- Shared step (DuckDB): one row per token of the number files, with its value as a double.
WITH split_lines AS (
    SELECT line_id, file_name, line_no,
           CASE WHEN contains(file_name, '/delimited/')
                THEN list_slice(string_split(line_text, ','), 1, len(string_split(line_text, ',')) - 1)
                WHEN contains(file_name, '/ints/') OR contains(file_name, '/floats/')
                THEN regexp_extract_all(line_text, '[^ \t]+') END AS toks
    FROM number_lines
), tokens AS (
    SELECT line_id, file_name, line_no, CAST(i + 1 AS INTEGER) AS pos, toks[i + 1] AS token,
           CASE WHEN regexp_full_match(toks[i + 1], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(toks[i + 1] AS DOUBLE) END AS value
    FROM (SELECT *, unnest(range(len(toks))) AS i FROM split_lines WHERE toks IS NOT NULL)
), integers AS (
    SELECT file_name, CAST(token AS BIGINT) AS ivalue,
           CASE WHEN contains(file_name, '/delimited/') THEN 'delimited' WHEN contains(file_name, '/ints/') THEN 'ints' END AS kind
    FROM tokens WHERE regexp_full_match(token, '[+-]?[0-9]+')
)
