-- For each record, its file's compliant and non-compliant counts up to and including it by seq.
WITH c AS (
  SELECT seq, regexp_extract(object_path, '[^/]*$') AS filename,
         coalesce(subnet IN ('subnet-a', 'subnet-b'), false) AS ok FROM flow_records)
SELECT seq, filename,
  sum(ok::BIGINT) OVER (PARTITION BY filename ORDER BY seq ROWS UNBOUNDED PRECEDING) AS compliant_count,
  sum((NOT ok)::BIGINT) OVER (PARTITION BY filename ORDER BY seq ROWS UNBOUNDED PRECEDING) AS non_compliant_count
FROM c
