-- Most sessions open at once by server and UTC day; only a start or midnight can bring a peak.
-- DuckDB, over the tables registered as views under their names.
WITH timed AS (
${timed_records}
), of_server AS (SELECT timed.*, server FROM timed JOIN log_files USING (source_file)),
sessions AS (
  SELECT server, visitor, min(requested_at) AS started_at, max(requested_at) AS ended_at, count(*) AS hits,
         min(struct_pack(moment := requested_at, day := day)).day AS day
  FROM (SELECT *, sum(new) OVER (PARTITION BY server, visitor ORDER BY requested_at) AS nth
        FROM (SELECT *, CASE WHEN requested_at - lag(requested_at) OVER (PARTITION BY server, visitor ORDER BY requested_at)
                                  > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new
              FROM of_server WHERE requested_at IS NOT NULL))
  GROUP BY server, visitor, nth
),
moments AS (
  SELECT server, started_at AS moment FROM sessions
  UNION
  SELECT server, CAST(d AS TIMESTAMP) FROM (
    SELECT server, unnest(generate_series(date_trunc('day', started_at), ended_at, INTERVAL 1 DAY)) AS d, started_at
    FROM sessions) WHERE d >= started_at
),
open_at AS (
  SELECT m.server, m.moment, count(*) AS open
  FROM moments m JOIN sessions s ON s.server = m.server AND m.moment BETWEEN s.started_at AND s.ended_at
  GROUP BY ALL
)
SELECT server, CAST(moment AS DATE) AS day, max(open) AS peak, arg_min(moment, struct_pack(a := -open, b := moment)) AS peak_at
FROM open_at GROUP BY server, CAST(moment AS DATE)
