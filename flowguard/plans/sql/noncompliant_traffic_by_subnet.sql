-- Per subnet value of non-compliant flows: flows, bytes, packets and distinct sources.
SELECT subnet, count(*) AS flows, sum(bytes) AS bytes, sum(packets)::BIGINT AS packets,
       count(DISTINCT src_ip) AS sources
FROM flow_records WHERE NOT coalesce(subnet IN ('subnet-a', 'subnet-b'), false)
GROUP BY subnet
