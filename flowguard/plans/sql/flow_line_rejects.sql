-- Text flow lines that do not fit the layout, with the first reason: token count, then
-- timestamp, then ports.
WITH t AS (SELECT object_path, line_no, value, string_split(value, ' ') AS tok FROM flow_lines),
r AS (
  SELECT object_path, line_no, value,
         CASE WHEN len(tok) < 6 OR len(tok) > 7 THEN 'token_count'
              WHEN NOT regexp_full_match(tok[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?')
                   OR TRY_CAST(CASE WHEN regexp_full_match(tok[1], '.*(Z|[+-][0-9]{2}:[0-9]{2})') THEN tok[1] ELSE tok[1] || 'Z' END AS TIMESTAMPTZ) IS NULL
                THEN 'timestamp'
              WHEN NOT coalesce(regexp_full_match(tok[3], '[+-]?[0-9]+') AND TRY_CAST(tok[3] AS INTEGER) IS NOT NULL, false)
                   OR NOT coalesce(regexp_full_match(tok[5], '[+-]?[0-9]+') AND TRY_CAST(tok[5] AS INTEGER) IS NOT NULL, false)
                THEN 'port'
         END AS reason
  FROM t)
SELECT object_path, line_no, value, reason FROM r WHERE reason IS NOT NULL
