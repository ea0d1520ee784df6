-- Sessions of each visitor, which end after 30 idle minutes.
-- DuckDB, over the tables registered as views under their names.
WITH timed AS (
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
SELECT visitor, started_at, ended_at, hits FROM sessions
