-- The ten source addresses with the most non-compliant flows, ties by address.
WITH s AS (
  SELECT src_ip, count(*) AS flows, sum(bytes) AS bytes FROM flow_records
  WHERE NOT coalesce(subnet IN ('subnet-a', 'subnet-b'), false) AND src_ip IS NOT NULL
  GROUP BY src_ip)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY flows DESC, src_ip) AS INT) AS rank, src_ip, flows, bytes FROM s)
WHERE rank <= 10
