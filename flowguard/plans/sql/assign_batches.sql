-- Per relay, slots of full batches of three in request_id order.
WITH k AS (
  SELECT request_id, relay, row_number() OVER (PARTITION BY relay ORDER BY request_id) - 1 AS k,
         count(*) OVER (PARTITION BY relay) AS n FROM event_bodies)
SELECT request_id, relay, k // 3 AS batch_no, CAST(k % 3 AS INT) AS slot FROM k
WHERE (k // 3 + 1) * 3 <= n
