-- Announced names matching no landed file of the decoded records or the raw JSON lines.
WITH landed AS (
  SELECT regexp_extract(object_path, '[^/]*$') AS f FROM flow_records
  UNION SELECT regexp_extract(object_path, '[^/]*$') FROM flow_json)
SELECT CAST(value AS VARCHAR) AS filename, count(*) AS announcements,
       min("timestamp") AS first_announced_at
FROM announcements
WHERE value IS NOT NULL AND CAST(value AS VARCHAR) NOT IN (SELECT f FROM landed)
GROUP BY 1
