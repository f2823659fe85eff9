-- Per landed JSON file: first landing, first announcement and the lag in whole seconds.
WITH landed AS (
  SELECT regexp_extract(object_path, '[^/]*$') AS filename, min(landed_at) AS first_landed_at
  FROM flow_json GROUP BY 1),
ann AS (
  SELECT CAST(value AS VARCHAR) AS filename, min("timestamp") AS first_announced_at
  FROM announcements WHERE value IS NOT NULL GROUP BY 1)
SELECT l.filename, l.first_landed_at, a.first_announced_at,
       trunc((epoch_us(a.first_announced_at) - epoch_us(l.first_landed_at)) / 1000000)::BIGINT AS lag_seconds
FROM landed l LEFT JOIN ann a USING (filename)
