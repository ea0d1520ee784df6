-- Visits of each day, by the day on which they began.
-- DuckDB, over the tables registered as views under their names.
WITH log_lines AS (  -- without the byte-order mark that may open a file
  SELECT source_file, line_no,
         CASE WHEN line_no = 1 AND starts_with(value, chr(65279)) THEN value[2:] ELSE value END AS value
  FROM main.log_lines
),
timed AS (
${timed_records}
),
sessions AS (
  SELECT visitor, min(requested_at) AS started_at, max(requested_at) AS ended_at, count(*) AS hits,
         min(struct_pack(at := requested_at, day := day)).day AS day
  FROM (SELECT *, sum(new) OVER (PARTITION BY visitor ORDER BY requested_at) AS nth
        FROM (SELECT *, CASE WHEN requested_at - lag(requested_at) OVER (PARTITION BY visitor ORDER BY requested_at)
                                  > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new
              FROM timed WHERE requested_at IS NOT NULL))
  GROUP BY visitor, nth
)
SELECT day, count(*) AS visits, count(DISTINCT visitor) AS visitors, CAST(sum(hits) AS BIGINT) AS hits,
       count(*) FILTER (hits = 1) AS single_hit_visits, avg(epoch(ended_at - started_at)) AS avg_seconds
FROM sessions GROUP BY day
