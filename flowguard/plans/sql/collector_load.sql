-- Per failover url: batches ranking it first, batches it answered and accepted.
WITH k AS (
  SELECT relay, request_id, received_at,
         row_number() OVER (PARTITION BY relay ORDER BY request_id) - 1 AS k,
         count(*) OVER (PARTITION BY relay) AS n FROM event_bodies),
b AS (
  SELECT relay, k // 3 AS batch_no, min(request_id) AS first_request_id,
         arg_max(received_at, k) AS batch_time
  FROM k WHERE (k // 3 + 1) * 3 <= n GROUP BY relay, k // 3),
ranked AS (
  SELECT b.*, c.endpoint_id, c.url,
         row_number() OVER (PARTITION BY relay, batch_no
                            ORDER BY md5(relay || ':' || batch_no || ':' || url)) AS rank
  FROM b JOIN (SELECT endpoint_id, url FROM collectors WHERE pool = 'failover') c ON true),
judged AS (
  SELECT r.*, coalesce(h.outcome, 'refused') AS outcome, h.status, h.response_body
  FROM ranked r LEFT JOIN collector_health h
    ON h.endpoint_id = r.endpoint_id AND h.valid_from <= r.batch_time AND r.batch_time < h.valid_to),
stopped AS (
  SELECT *, min(CASE WHEN outcome = 'response' THEN rank END)
              OVER (PARTITION BY relay, batch_no) AS stop_rank FROM judged),
attempts AS (SELECT * FROM stopped WHERE stop_rank IS NULL OR rank <= stop_rank)
, receipts AS (
  SELECT relay, batch_no, max(CASE WHEN outcome = 'response' THEN url END) AS endpoint,
         max(CASE WHEN outcome = 'response' THEN status END) AS status
  FROM attempts GROUP BY relay, batch_no)
SELECT c.url AS endpoint,
       (SELECT count(*) FROM ranked r WHERE r.rank = 1 AND r.url = c.url) AS first_choice,
       (SELECT count(*) FROM receipts x WHERE x.endpoint = c.url) AS responses,
       (SELECT count(*) FROM receipts x WHERE x.endpoint = c.url AND x.status = 200) AS delivered
FROM collectors c WHERE c.pool = 'failover'
