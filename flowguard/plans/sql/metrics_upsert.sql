-- Fresh per-file counts merged as a new epoch into the latest stored metrics.
WITH fresh AS (
  SELECT regexp_extract(object_path, '[^/]*$') AS filename,
         count(*) FILTER (WHERE coalesce(subnet IN ('subnet-a', 'subnet-b'), false)) AS compliant_count,
         count(*) FILTER (WHERE NOT coalesce(subnet IN ('subnet-a', 'subnet-b'), false)) AS non_compliant_count
  FROM flow_records GROUP BY 1),
stored AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY filename ORDER BY
        epoch_id DESC, coalesce(compliant_count, 0) + coalesce(non_compliant_count, 0) DESC,
        "timestamp" DESC, compliant_count DESC NULLS LAST, non_compliant_count DESC NULLS LAST) AS rn
    FROM metric_history WHERE filename IS NOT NULL) WHERE rn = 1),
e AS (SELECT max(epoch_id) + 1 AS new_epoch FROM metric_history)
SELECT coalesce(f.filename, s.filename) AS filename,
       CASE WHEN f.filename IS NOT NULL THEN e.new_epoch ELSE s.epoch_id END AS epoch_id,
       CASE WHEN f.filename IS NOT NULL THEN f.compliant_count ELSE s.compliant_count END AS compliant_count,
       CASE WHEN f.filename IS NOT NULL THEN f.non_compliant_count ELSE s.non_compliant_count END AS non_compliant_count
FROM fresh f FULL OUTER JOIN stored s ON f.filename = s.filename CROSS JOIN e
