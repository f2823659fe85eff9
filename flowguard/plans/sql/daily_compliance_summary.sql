-- Per UTC day of flow start: flows, compliant and non-compliant counts, non-compliant bytes.
WITH c AS (SELECT CAST(start_time AS DATE) AS day, bytes,
                  coalesce(subnet IN ('subnet-a', 'subnet-b'), false) AS ok FROM flow_records)
SELECT day, count(*) AS flows, count(*) FILTER (WHERE ok) AS compliant_count,
       count(*) FILTER (WHERE NOT ok) AS non_compliant_count,
       sum(bytes) FILTER (WHERE NOT ok) AS non_compliant_bytes
FROM c GROUP BY day
