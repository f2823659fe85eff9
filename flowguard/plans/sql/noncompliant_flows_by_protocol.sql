-- Per stored protocol value: all flows, flows whose subnet is not whitelisted (NULL included)
-- and the bytes of those.
SELECT protocol,
       count(*) AS flows,
       count(*) FILTER (WHERE NOT coalesce(subnet IN ('subnet-a', 'subnet-b'), false)) AS non_compliant_flows,
       sum(bytes) FILTER (WHERE NOT coalesce(subnet IN ('subnet-a', 'subnet-b'), false)) AS non_compliant_bytes
FROM flow_records
GROUP BY protocol
