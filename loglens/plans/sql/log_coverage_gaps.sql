-- Stretches of over an hour in which a server's log has no request.
-- DuckDB, over the tables registered as views under their names.
WITH timed AS (
${timed_records}
), of_server AS (SELECT timed.*, server FROM timed JOIN log_files USING (source_file)),
span AS (SELECT min(requested_at) AS a, max(requested_at) AS b FROM of_server),
points AS (
  SELECT DISTINCT server, requested_at AS moment FROM of_server WHERE requested_at IS NOT NULL
  UNION SELECT server, a FROM log_files, span UNION SELECT server, b FROM log_files, span
)
SELECT server, silent_from, moment AS silent_to
FROM (SELECT *, lag(moment) OVER (PARTITION BY server ORDER BY moment) AS silent_from FROM points)
WHERE moment - silent_from > INTERVAL 1 HOUR
