-- Caller-built records less statuses 304 and 400 and null statuses.
-- DuckDB, over the tables registered as views under their names.
SELECT visitor, date, method, url, responseCode FROM access_records
WHERE responseCode IS NOT NULL AND responseCode NOT IN ('304', '400')
