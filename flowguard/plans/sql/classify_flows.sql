-- Each flow record's file (base name of its object) and whether its subnet is whitelisted.
SELECT seq, regexp_extract(object_path, '[^/]*$') AS filename,
       coalesce(subnet IN ('subnet-a', 'subnet-b'), false) AS compliant
FROM flow_records
