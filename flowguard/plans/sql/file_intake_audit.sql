-- Lines, announcements, records and stored counts of every file name.
WITH landed AS (
  SELECT split_part(object_path, '/', -1) AS filename, count(*) AS n FROM flow_json GROUP BY 1),
announced AS (SELECT decode(value) AS filename, count(*) AS n FROM announcements GROUP BY 1),
decoded AS (
  SELECT split_part(object_path, '/', -1) AS filename, count(*) AS n FROM flow_records GROUP BY 1),
stored AS (
  SELECT filename, coalesce(compliant_count, 0) + coalesce(non_compliant_count, 0) AS n FROM (
    SELECT *, row_number() OVER (PARTITION BY filename ORDER BY
        epoch_id DESC, coalesce(compliant_count, 0) + coalesce(non_compliant_count, 0) DESC) AS rn
    FROM metric_history)
  WHERE rn = 1),
names AS (
  SELECT filename FROM landed UNION SELECT filename FROM announced
  UNION SELECT filename FROM decoded UNION SELECT filename FROM stored)
SELECT filename, coalesce(l.n, 0) AS landed_lines, coalesce(a.n, 0) AS announcements,
       coalesce(d.n, 0) AS records, s.n AS stored_count,
       coalesce(d.n, 0) - coalesce(s.n, 0) AS uncounted
FROM names LEFT JOIN landed l USING (filename) LEFT JOIN announced a USING (filename)
LEFT JOIN decoded d USING (filename) LEFT JOIN stored s USING (filename)
WHERE filename IS NOT NULL
