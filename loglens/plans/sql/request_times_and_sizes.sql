-- Time in UTC and response size of each parsed line.
-- DuckDB, over the tables registered as views under their names.
WITH timed AS (
${timed_records}
)
SELECT source_file, line_no, requested_at, bytes FROM timed
