-- Top 10 visitors per day over caller-built records.
-- DuckDB, over the tables registered as views under their names.
WITH rec AS (SELECT * FROM access_records),
hits AS (
SELECT visitor, date, CAST(count(*) AS BIGINT) AS count FROM rec
GROUP BY visitor, date
),
ranked AS (
  SELECT visitor, date, count,
         CAST(dense_rank() OVER (PARTITION BY date ORDER BY count DESC) AS INTEGER) AS dense_rank
  FROM hits
)
SELECT visitor, date, count, dense_rank FROM ranked WHERE dense_rank <= 10
ORDER BY date ASC NULLS FIRST, count DESC
