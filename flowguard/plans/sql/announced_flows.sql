-- Flow records of announced files, once each.
SELECT seq, regexp_extract(object_path, '[^/]*$') AS filename, start_time, end_time,
       src_ip, dst_ip, protocol, subnet, bytes, packets
FROM flow_records
WHERE regexp_extract(object_path, '[^/]*$') IN
      (SELECT CAST(value AS VARCHAR) FROM announcements WHERE value IS NOT NULL)
