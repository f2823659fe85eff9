-- Non-compliant flows per source, cut into incidents at pauses of more than 30 minutes.
WITH flows AS (
  SELECT DISTINCT * EXCLUDE (seq) FROM flow_records
  WHERE coalesce(subnet NOT IN ('subnet-a', 'subnet-b'), true)
    AND src_ip IS NOT NULL AND start_time IS NOT NULL),
paused AS (
  SELECT *, coalesce(start_time - lag(start_time) OVER (PARTITION BY src_ip ORDER BY start_time)
                     > INTERVAL 30 MINUTE, true) AS begins FROM flows),
numbered AS (
  SELECT *, sum(begins::INT) OVER (PARTITION BY src_ip ORDER BY start_time) AS incident FROM paused)
SELECT src_ip, min(start_time) AS started_at, max(start_time) AS last_flow_at, count(*) AS flows,
       CAST(sum(bytes) AS BIGINT) AS bytes, count(DISTINCT dst_ip) AS destinations
FROM numbered GROUP BY src_ip, incident
