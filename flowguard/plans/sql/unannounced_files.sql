-- Files with flow records that were never announced, with their record counts.
SELECT regexp_extract(object_path, '[^/]*$') AS filename, count(*) AS records
FROM flow_records
WHERE regexp_extract(object_path, '[^/]*$') NOT IN
      (SELECT CAST(value AS VARCHAR) FROM announcements WHERE value IS NOT NULL)
GROUP BY 1
