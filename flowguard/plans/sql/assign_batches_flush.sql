-- Per relay, slots of batches of three in request_id order, the short tail included.
SELECT request_id, relay,
       (row_number() OVER (PARTITION BY relay ORDER BY request_id) - 1) // 3 AS batch_no,
       CAST((row_number() OVER (PARTITION BY relay ORDER BY request_id) - 1) % 3 AS INT) AS slot
FROM event_bodies
