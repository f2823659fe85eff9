-- Flow records where at least one address equals no whitelisted ip entry.
WITH ips AS (SELECT DISTINCT value FROM whitelist WHERE kind = 'ip' AND value IS NOT NULL)
SELECT f.* FROM flow_records f
WHERE NOT (coalesce(f.src_ip IN (SELECT value FROM ips), false)
           AND coalesce(f.dst_ip IN (SELECT value FROM ips), false))
