-- Compliant and non-compliant flow records per object base name.
SELECT regexp_extract(object_path, '[^/]*$') AS filename,
       count(*) FILTER (WHERE coalesce(subnet IN ('subnet-a', 'subnet-b'), false)) AS compliant_count,
       count(*) FILTER (WHERE NOT coalesce(subnet IN ('subnet-a', 'subnet-b'), false)) AS non_compliant_count
FROM flow_records GROUP BY 1
