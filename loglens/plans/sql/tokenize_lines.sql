-- Tokens of every log line and their number.
-- DuckDB, over the tables registered as views under their names.
WITH tok AS (
  SELECT source_file, line_no, value,
         CASE WHEN length(value) > 0 AND length(rtrim(value, ' ')) = 0 THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS t
  FROM log_lines
)
SELECT source_file, line_no, CAST(len(t) AS INTEGER) AS token_count, t AS tokens FROM tok
