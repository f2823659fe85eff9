-- Add and retract messages of per-record running counts per file.
WITH c AS (
  SELECT seq, regexp_extract(object_path, '[^/]*$') AS filename,
         coalesce(subnet IN ('subnet-a', 'subnet-b'), false) AS ok FROM flow_records),
r AS (
  SELECT seq, filename,
    sum(ok::BIGINT) OVER w AS c, sum((NOT ok)::BIGINT) OVER w AS n,
    lag(seq) OVER (PARTITION BY filename ORDER BY seq) AS prev_seq, ok
  FROM c WINDOW w AS (PARTITION BY filename ORDER BY seq ROWS UNBOUNDED PRECEDING))
SELECT filename, seq, true AS is_add, c AS compliant_count, n AS non_compliant_count FROM r
UNION ALL
SELECT filename, seq, false, c - ok::BIGINT, n - (NOT ok)::BIGINT FROM r WHERE prev_seq IS NOT NULL
