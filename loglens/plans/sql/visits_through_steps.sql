-- How far visitors get along three pages within 30 minutes of opening the first.
-- DuckDB, over the tables registered as views under their names.
WITH timed AS (
${timed_records}
),
hits AS (SELECT DISTINCT visitor, url, requested_at AS at FROM timed WHERE requested_at IS NOT NULL),
two AS (
  SELECT a.visitor, a.at AS started_at, min(b.at) AS second
  FROM hits a LEFT JOIN hits b ON b.visitor = a.visitor AND b.url = '/news/index.html'
       AND b.at BETWEEN a.at AND a.at + INTERVAL 30 MINUTE
  WHERE a.url = '/index.html' GROUP BY ALL
),
three AS (
  SELECT t.visitor, started_at, second, min(c.at) AS completed_at
  FROM two t LEFT JOIN hits c ON c.visitor = t.visitor AND c.url = '/catalog/index.html'
       AND c.at BETWEEN t.second AND t.started_at + INTERVAL 30 MINUTE
  GROUP BY ALL
)
SELECT visitor, started_at, CAST(1 + (second IS NOT NULL)::INT + (completed_at IS NOT NULL)::INT AS INT) AS steps_reached,
       completed_at
FROM three
