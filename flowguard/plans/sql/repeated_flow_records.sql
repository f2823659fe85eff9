-- Groups of flow records equal in every column but seq, with more than one row.
SELECT min(seq) AS first_seq, object_path, start_time, src_ip, dst_ip, count(*) AS copies
FROM flow_records
GROUP BY object_path, start_time, end_time, src_ip, dst_ip, protocol, subnet, bytes, packets, filename
HAVING count(*) > 1
