-- Files whose last counts of an epoch are below those of the previous epoch.
WITH last AS (
  SELECT filename, epoch_id, compliant_count, non_compliant_count FROM (
    SELECT *, row_number() OVER (PARTITION BY filename, epoch_id ORDER BY
        coalesce(compliant_count, 0) + coalesce(non_compliant_count, 0) DESC,
        "timestamp" DESC, compliant_count DESC NULLS LAST, non_compliant_count DESC NULLS LAST) AS rn
    FROM metric_history WHERE filename IS NOT NULL) WHERE rn = 1),
paired AS (
  SELECT filename, epoch_id, lag(epoch_id) OVER w AS prev_epoch_id,
         compliant_count, lag(compliant_count) OVER w AS prev_compliant_count,
         non_compliant_count, lag(non_compliant_count) OVER w AS prev_non_compliant_count
  FROM last WINDOW w AS (PARTITION BY filename ORDER BY epoch_id))
SELECT * FROM paired
WHERE prev_epoch_id IS NOT NULL
  AND (coalesce(compliant_count < prev_compliant_count, false)
       OR coalesce(non_compliant_count < prev_non_compliant_count, false))
