-- The earliest file with the same lines, for every log file.
-- DuckDB, over the tables registered as views under their names.
WITH contents AS (
  SELECT source_file, list({'n': line_no, 'v': value} ORDER BY line_no) AS content
  FROM (SELECT DISTINCT source_file, line_no, value FROM log_lines)
  GROUP BY source_file
)
SELECT source_file,
       CASE WHEN content IS NULL THEN source_file
            ELSE first_value(source_file) OVER (
              PARTITION BY content ORDER BY received_at NULLS LAST, source_file) END AS first_delivery
FROM log_files LEFT JOIN contents USING (source_file)
