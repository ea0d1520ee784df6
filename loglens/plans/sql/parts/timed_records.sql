-- Access records with their time in UTC, size and calendar day.
WITH tok AS (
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
  SELECT source_file, line_no, n, t,
         t[1] AS visitor,
         substring(t[4], 2, strpos(t[4], ':') - 2) AS date,
         substring(t[6], 2) AS method,
         CASE WHEN n = 10 THEN regexp_replace(t[7], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
              ELSE substring(t[7], 1, length(t[7]) - 1) END AS url,
         regexp_replace(CASE WHEN n = 10 THEN t[9] ELSE t[8] END,
                        '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS responseCode
  FROM cls WHERE line_class = 'parsed'
)
SELECT source_file, line_no, visitor, date, method, url, responseCode,
       CASE WHEN regexp_full_match(t[4], '\[[0-9]{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
             AND regexp_full_match(t[5], '[+-](0[0-9]|1[0-4])[0-5][0-9]\]')
            THEN try_strptime(t[4], '[%d/%b/%Y:%H:%M:%S')
                 - to_minutes(CAST((CASE WHEN t[5][1] = '-' THEN -1 ELSE 1 END)
                     * (TRY_CAST(t[5][2:3] AS BIGINT) * 60 + TRY_CAST(t[5][4:5] AS BIGINT)) AS BIGINT))
       END AS requested_at,
       CASE WHEN regexp_full_match(regexp_replace(t[-1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[0-9]+')
            THEN TRY_CAST(regexp_replace(t[-1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END AS bytes,
       CASE WHEN regexp_full_match(date, '[0-9]{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}')
            THEN CAST(try_strptime(date, '%d/%b/%Y') AS DATE) END AS day
FROM rec
