-- Undelivered batches, sent again at every full hour by the same failover rule.
WITH k AS (
  SELECT relay, request_id, received_at,
         row_number() OVER (PARTITION BY relay ORDER BY request_id) - 1 AS k,
         count(*) OVER (PARTITION BY relay) AS n FROM event_bodies),
b AS (
  SELECT relay, k // 3 AS batch_no, arg_max(received_at, k) AS batch_time
  FROM k WHERE (k // 3 + 1) * 3 <= n GROUP BY relay, k // 3),
ranked AS (
  SELECT b.*, c.endpoint_id, c.url, md5(relay || ':' || batch_no || ':' || url) AS place
  FROM b JOIN (SELECT * FROM collectors WHERE pool = 'failover') c ON true),
first_try AS (
  SELECT relay, batch_no, any_value(batch_time) AS batch_time,
         CASE WHEN count(*) FILTER (outcome = 'response') = 0 THEN 500
              ELSE arg_min_null(status, place) FILTER (outcome = 'response') END AS first_status
  FROM ranked r LEFT JOIN collector_health h ON h.endpoint_id = r.endpoint_id
    AND h.valid_from <= r.batch_time AND r.batch_time < h.valid_to
  GROUP BY relay, batch_no),
dead AS (SELECT * FROM first_try WHERE first_status IS DISTINCT FROM 200),
hours AS (
  SELECT unnest(generate_series(date_trunc('hour', (SELECT min(batch_time) FROM dead)),
                                (SELECT max(valid_to) FROM collector_health), INTERVAL 1 HOUR)) AS hour),
log AS (
  SELECT hour, endpoint_id, status FROM hours JOIN collector_health
    ON valid_from <= hour AND hour < valid_to WHERE outcome = 'response'),
tries AS (
  SELECT relay, batch_no, hour, arg_min_null(l.status, place) AS status, arg_min(url, place) AS endpoint
  FROM dead JOIN ranked r USING (relay, batch_no) JOIN log l
    ON l.endpoint_id = r.endpoint_id AND hour > r.batch_time
  GROUP BY relay, batch_no, hour),
arrived AS (
  SELECT relay, batch_no, min(hour) AS delivered_at, arg_min(endpoint, hour) AS endpoint
  FROM tries WHERE status = 200 GROUP BY relay, batch_no)
SELECT relay, batch_no, first_status, delivered_at, endpoint,
       date_diff('hour', date_trunc('hour', batch_time), delivered_at) AS resends
FROM dead LEFT JOIN arrived USING (relay, batch_no)
