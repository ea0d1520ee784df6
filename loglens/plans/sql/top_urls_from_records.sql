-- Top 10 URLs per day over caller-built records, 304, 400 and null statuses left out.
-- DuckDB, over the tables registered as views under their names.
WITH rec AS (SELECT * FROM access_records),
hits AS (
SELECT url, date, CAST(count(*) AS BIGINT) AS count FROM rec
WHERE responseCode IS NOT NULL AND responseCode NOT IN ('304', '400')
GROUP BY url, date
),
ranked AS (
  SELECT url, date, count,
         CAST(dense_rank() OVER (PARTITION BY date ORDER BY count DESC) AS INTEGER) AS dense_rank
  FROM hits
)
SELECT url, date, count, dense_rank FROM ranked WHERE dense_rank <= 10
ORDER BY date ASC NULLS FIRST, count DESC
