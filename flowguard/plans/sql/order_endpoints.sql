-- Per full batch, the failover pool ranked by MD5 of relay:batch_no:url.
WITH k AS (
  SELECT relay, row_number() OVER (PARTITION BY relay ORDER BY request_id) - 1 AS k,
         count(*) OVER (PARTITION BY relay) AS n FROM event_bodies),
b AS (SELECT DISTINCT relay, k // 3 AS batch_no FROM k WHERE (k // 3 + 1) * 3 <= n)
SELECT relay, batch_no,
       CAST(row_number() OVER (PARTITION BY relay, batch_no
                               ORDER BY md5(relay || ':' || batch_no || ':' || url)) AS INT) AS rank,
       endpoint_id, url
FROM b CROSS JOIN (SELECT endpoint_id, url FROM collectors WHERE pool = 'failover')
