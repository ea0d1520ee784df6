-- Short log lines as corrupt-line text.
-- DuckDB, over the tables registered as views under their names.
WITH tok AS (
  SELECT source_file, line_no, value,
         CASE WHEN length(value) > 0 AND length(rtrim(value, ' ')) = 0 THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS t
  FROM log_lines
),
cls AS (
  SELECT *, CAST(len(t) AS INTEGER) AS n,
         CASE WHEN len(t) < 9 THEN 'short'
              WHEN len(t) > 10 THEN 'overlong'
              WHEN coalesce(strpos(t[4], ':'), 0) < 2 OR t[6] = ''
                   OR (len(t) = 9 AND t[7] = '') THEN 'invalid'
              ELSE 'parsed' END AS line_class
  FROM tok
)
SELECT source_file, line_no, CAST(n AS VARCHAR) || ' - ' || array_to_string(t, ' ') AS value
FROM cls WHERE line_class = 'short'
