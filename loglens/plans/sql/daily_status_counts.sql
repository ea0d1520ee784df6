-- Hits per status per day.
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
),
rec AS (
  SELECT source_file, line_no, n,
         t[1] AS visitor,
         substring(t[4], 2, strpos(t[4], ':') - 2) AS date,
         substring(t[6], 2) AS method,
         CASE WHEN n = 10 THEN regexp_replace(t[7], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
              ELSE substring(t[7], 1, length(t[7]) - 1) END AS url,
         regexp_replace(CASE WHEN n = 10 THEN t[9] ELSE t[8] END,
                        '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS responseCode
  FROM cls WHERE line_class = 'parsed'
)
SELECT date, responseCode, CAST(count(*) AS BIGINT) AS count FROM rec GROUP BY date, responseCode
