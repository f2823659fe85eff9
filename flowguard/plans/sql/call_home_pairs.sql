-- Address pairs whose non-compliant flows recur, with their most frequent interval of up to a day.
WITH active AS (
  SELECT DISTINCT src_ip, dst_ip, epoch_us(start_time) // 60000000 AS minute FROM flow_records
  WHERE src_ip IS NOT NULL AND dst_ip IS NOT NULL AND start_time IS NOT NULL
    AND coalesce(subnet NOT IN ('subnet-a', 'subnet-b'), true)
), busy AS (
  SELECT src_ip, dst_ip, count(*) AS active_minutes FROM active GROUP BY ALL HAVING count(*) >= 5
), gaps AS (
  SELECT a.src_ip, a.dst_ip, b.minute - a.minute AS gap, count(*) AS n
  FROM busy JOIN active a USING (src_ip, dst_ip)
  JOIN active b ON a.src_ip = b.src_ip AND a.dst_ip = b.dst_ip AND b.minute > a.minute AND b.minute <= a.minute + 1440
  GROUP BY ALL
), best AS (
  SELECT * FROM gaps QUALIFY row_number() OVER (PARTITION BY src_ip, dst_ip ORDER BY n DESC, gap) = 1
)
SELECT src_ip, dst_ip, active_minutes, gap AS period_minutes, coalesce(n, 0) AS repeats
FROM busy LEFT JOIN best USING (src_ip, dst_ip)
