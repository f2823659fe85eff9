-- Per-file counts over only the records with an address missing from the ip whitelist.
WITH ips AS (SELECT DISTINCT value FROM whitelist WHERE kind = 'ip' AND value IS NOT NULL),
counted AS (
  SELECT * FROM flow_records f
  WHERE NOT (coalesce(f.src_ip IN (SELECT value FROM ips), false)
             AND coalesce(f.dst_ip IN (SELECT value FROM ips), false)))
SELECT regexp_extract(object_path, '[^/]*$') AS filename,
       count(*) FILTER (WHERE coalesce(subnet IN ('subnet-a', 'subnet-b'), false)) AS compliant_count,
       count(*) FILTER (WHERE NOT coalesce(subnet IN ('subnet-a', 'subnet-b'), false)) AS non_compliant_count
FROM counted GROUP BY 1
