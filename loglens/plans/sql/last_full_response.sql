-- For each 304 answer, the visitor's last full download of that URL.
-- DuckDB, over the tables registered as views under their names.
WITH timed AS (
${timed_records}
)
SELECT source_file, line_no, latest.at AS full_at, nullif(latest.size, -1) AS full_bytes
FROM (
  SELECT a.source_file, a.line_no,
         max(CASE WHEN b.visitor IS NOT NULL
                  THEN struct_pack(at := b.requested_at, size := coalesce(b.bytes, -1)) END) AS latest
  FROM timed a LEFT JOIN timed b ON a.visitor = b.visitor AND a.url = b.url AND b.method = 'GET'
       AND b.responseCode = '200' AND b.requested_at <= a.requested_at
  WHERE a.responseCode = '304' GROUP BY a.source_file, a.line_no
)
