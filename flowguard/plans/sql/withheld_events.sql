-- Per relay, the events of its short last batch with their slot.
WITH k AS (
  SELECT request_id, relay, row_number() OVER (PARTITION BY relay ORDER BY request_id) - 1 AS k,
         count(*) OVER (PARTITION BY relay) AS n FROM event_bodies)
SELECT request_id, relay, CAST(k % 3 AS INT) AS position FROM k WHERE (k // 3 + 1) * 3 > n
