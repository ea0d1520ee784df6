-- Both top-N reports of every accepted configuration.
-- DuckDB, over the tables registered as views under their names.
WITH checked AS (
  SELECT config_id, filter_response_codes,
         regexp_replace(number_of_results, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS n_text,
         write_corrupt, gz_location
  FROM job_configs
), decided AS (
  SELECT *,
         CASE WHEN regexp_full_match(n_text, '\+?[0-9]+') THEN TRY_CAST(n_text AS BIGINT) END AS n_value,
         coalesce(write_corrupt IN ('true', 'yes', 'on', 'false', 'no', 'off'), false) AS flag_ok
  FROM checked
), accepted AS (
  SELECT *, coalesce(n_value BETWEEN 1 AND 2147483647, false) AND flag_ok
            AND filter_response_codes IS NOT NULL
            AND coalesce(length(gz_location) > 0, false) AS accepted
  FROM decided
),
tok AS (
  SELECT source_file, line_no, value,
         CASE WHEN length(value) > 0 AND length(rtrim(value, ' ')) = 0 THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS t
  FROM log_lines
),
cls AS (
  SELECT *, CAST(len(t) AS INTEGER) AS n,
         CASE WHEN len(t) < 9 THEN 'short'
              WHEN len(t) > 10 THEN 'overlong'
              WHEN coalesce(strpos(t[4], ':'), 0) < 2 OR t[6] = ''
                   OR (len(t) = 9 AND t[7] = '') THEN 'invalid'
              ELSE 'parsed' END AS line_class
  FROM tok
),
rec AS (
  SELECT source_file, line_no, n,
         t[1] AS visitor,
         substring(t[4], 2, strpos(t[4], ':') - 2) AS date,
         substring(t[6], 2) AS method,
         CASE WHEN n = 10 THEN regexp_replace(t[7], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
              ELSE substring(t[7], 1, length(t[7]) - 1) END AS url,
         regexp_replace(CASE WHEN n = 10 THEN t[9] ELSE t[8] END,
                        '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS responseCode
  FROM cls WHERE line_class = 'parsed'
),
cfg AS (SELECT config_id, CAST(n_value AS INTEGER) AS n, filter_response_codes AS codes FROM accepted WHERE accepted),
vh AS (SELECT visitor AS key, date, CAST(count(*) AS BIGINT) AS count FROM rec GROUP BY 1, 2),
vr AS (SELECT key, date, count, CAST(dense_rank() OVER (PARTITION BY date ORDER BY count DESC) AS INTEGER) AS dense_rank FROM vh),
uh AS (
  SELECT cfg.config_id, rec.url AS key, rec.date, CAST(count(*) AS BIGINT) AS count
  FROM cfg JOIN rec ON NOT list_contains(cfg.codes, rec.responseCode)
  GROUP BY 1, 2, 3
),
ur AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY config_id, date ORDER BY count DESC) AS INTEGER) AS dense_rank FROM uh)
SELECT CAST(cfg.config_id AS BIGINT) AS config_id, 'visitors' AS report, vr.key, vr.date, vr.count, vr.dense_rank
FROM cfg JOIN vr ON vr.dense_rank <= cfg.n
UNION ALL
SELECT CAST(cfg.config_id AS BIGINT), 'urls', ur.key, ur.date, ur.count, ur.dense_rank
FROM cfg JOIN ur ON ur.config_id = cfg.config_id AND ur.dense_rank <= cfg.n
