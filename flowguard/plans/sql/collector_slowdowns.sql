-- Since when each collector has been answering more slowly, with its mean durations before and after.
WITH readings AS (
  SELECT endpoint_id, measured_at, least(duration_ms, 10000)::HUGEINT AS ms,
    row_number() OVER w - 1 AS earlier, count(*) OVER (PARTITION BY endpoint_id) AS n,
    sum(least(duration_ms, 10000)) OVER (PARTITION BY endpoint_id) AS total,
    coalesce(sum(least(duration_ms, 10000)) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS spent
  FROM collector_timings WHERE duration_ms >= 0
  WINDOW w AS (PARTITION BY endpoint_id ORDER BY measured_at, timing_id)
), best AS (
  SELECT *, earlier * total - n * spent AS weight FROM readings
  QUALIFY row_number() OVER (PARTITION BY endpoint_id ORDER BY earlier * total - n * spent DESC, earlier) = 1
)
SELECT endpoint_id, url AS endpoint, CASE WHEN weight > 0 THEN measured_at END AS slower_since,
  CASE WHEN weight > 0 THEN spent::DOUBLE / earlier ELSE total::DOUBLE / n END AS before_ms,
  CASE WHEN weight > 0 THEN (total - spent)::DOUBLE / (n - earlier) END AS after_ms
FROM best JOIN collectors USING (endpoint_id)
