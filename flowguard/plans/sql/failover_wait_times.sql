-- Waiting time per full batch: endpoints in order, judged by health log and latest timing.
WITH k AS (
  SELECT relay, request_id, received_at,
         row_number() OVER (PARTITION BY relay ORDER BY request_id) - 1 AS k,
         count(*) OVER (PARTITION BY relay) AS n FROM event_bodies),
b AS (
  SELECT relay, k // 3 AS batch_no, arg_max(received_at, k) AS batch_time
  FROM k WHERE (k // 3 + 1) * 3 <= n GROUP BY relay, k // 3),
pairs AS (
  SELECT b.*, c.endpoint_id, c.url, row_number() OVER (
           PARTITION BY relay, batch_no ORDER BY md5(relay || ':' || batch_no || ':' || url)) AS rank
  FROM b JOIN (SELECT * FROM collectors WHERE pool = 'failover') c ON true),
timings AS (
  SELECT endpoint_id, measured_at, arg_max(duration_ms, timing_id) AS duration_ms
  FROM collector_timings WHERE duration_ms >= 0 GROUP BY ALL),
timed AS (
  SELECT p.*, coalesce(t.duration_ms, 0) AS ms, coalesce(h.outcome, 'refused') AS outcome
  FROM pairs p ASOF LEFT JOIN timings t
    ON p.endpoint_id = t.endpoint_id AND p.batch_time >= t.measured_at
  LEFT JOIN collector_health h ON h.endpoint_id = p.endpoint_id
    AND h.valid_from <= p.batch_time AND p.batch_time < h.valid_to),
judged AS (
  SELECT *, outcome = 'response' AND ms < 10000 AS answers,
         CASE WHEN outcome = 'timeout' THEN 10000 ELSE least(ms, 10000) END AS cost FROM timed),
stopped AS (
  SELECT *, coalesce(min(rank) FILTER (answers) OVER (PARTITION BY relay, batch_no), 1000000) AS stop
  FROM judged)
SELECT relay, batch_no, CAST(count(*) FILTER (rank <= stop) AS INT) AS attempts,
       max(url) FILTER (rank = stop) AS endpoint,
       CAST(sum(cost) FILTER (rank <= stop) AS BIGINT) AS wait_ms,
       min(ms) FILTER (answers) AS fastest_ms
FROM stopped GROUP BY relay, batch_no
