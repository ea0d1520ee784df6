-- URLs that answered 404 and haven't worked since.
-- DuckDB, over the tables registered as views under their names.
WITH timed AS (
${timed_records}
),
worked AS (
  SELECT url, max(requested_at) AS last_worked_at FROM timed WHERE responseCode IN ('200', '304') GROUP BY url
)
SELECT url, last_worked_at, min(requested_at) AS first_missing_at, count(*) AS misses, count(DISTINCT visitor) AS visitors
FROM timed LEFT JOIN worked USING (url)
WHERE responseCode = '404' AND requested_at IS NOT NULL
      AND (last_worked_at IS NULL OR requested_at > last_worked_at)
GROUP BY url, last_worked_at
