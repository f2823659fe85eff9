-- Each file's last metric row by epoch, total, time, then counts with nulls first.
SELECT filename, epoch_id, compliant_count, non_compliant_count, "timestamp" FROM (
  SELECT *, row_number() OVER (PARTITION BY filename ORDER BY
      epoch_id DESC, coalesce(compliant_count, 0) + coalesce(non_compliant_count, 0) DESC,
      "timestamp" DESC, compliant_count DESC NULLS LAST, non_compliant_count DESC NULLS LAST) AS rn
  FROM metric_history WHERE filename IS NOT NULL)
WHERE rn = 1
