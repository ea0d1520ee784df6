-- Which run configurations are accepted, with N, the flag and the codes.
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
)
SELECT CAST(config_id AS BIGINT) AS config_id, accepted,
       CASE WHEN accepted THEN CAST(n_value AS INTEGER) END AS n,
       CASE WHEN accepted THEN write_corrupt IN ('true', 'yes', 'on') END AS write_corrupt,
       filter_response_codes AS codes
FROM accepted
