-- How many of each day's visitors had come in the 7 or 28 days before, counted exactly.
-- DuckDB, over the tables registered as views under their names.
WITH timed AS (
${timed_records}
),
seen AS (SELECT DISTINCT visitor, day FROM timed WHERE day IS NOT NULL)
SELECT a.day, count(DISTINCT a.visitor) AS visitors,
       count(DISTINCT a.visitor) FILTER (b.day >= a.day - 7) AS returning_7, count(DISTINCT b.visitor) AS returning_28
FROM seen a LEFT JOIN seen b ON a.visitor = b.visitor AND b.day BETWEEN a.day - 28 AND a.day - 1
GROUP BY a.day
