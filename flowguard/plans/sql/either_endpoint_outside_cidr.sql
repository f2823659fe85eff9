-- Flow records with at least one address outside every valid whitelisted IPv4 CIDR range.
WITH blocks AS (
  SELECT TRY_CAST(p[1] AS BIGINT) * 16777216 + TRY_CAST(p[2] AS BIGINT) * 65536 + TRY_CAST(p[3] AS BIGINT) * 256 + TRY_CAST(p[4] AS BIGINT) AS net,
         TRY_CAST(p[5] AS BIGINT) AS bits
  FROM (SELECT string_split(replace(value, '/', '.'), '.') AS p FROM whitelist
        WHERE kind = 'cidr'
          AND regexp_matches(value, '^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}/[0-9]{1,2}$'))
  WHERE TRY_CAST(p[1] AS INT) <= 255 AND TRY_CAST(p[2] AS INT) <= 255 AND TRY_CAST(p[3] AS INT) <= 255 AND TRY_CAST(p[4] AS INT) <= 255
    AND TRY_CAST(p[5] AS INT) <= 32
), ranges AS (
  SELECT net - net % (1::BIGINT << (32 - bits)) AS lo,
         net - net % (1::BIGINT << (32 - bits)) + (1::BIGINT << (32 - bits)) - 1 AS hi
  FROM blocks
), addr AS (
  SELECT f.*,
    CASE WHEN regexp_matches(src_ip, '^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}$')
          AND list_bool_and(list_transform(string_split(src_ip, '.'), lambda x: TRY_CAST(x AS INT) <= 255))
         THEN list_reduce(list_transform(string_split(src_ip, '.'), lambda x: TRY_CAST(x AS BIGINT)), lambda a, b: a * 256 + b)
    END AS src_n,
    CASE WHEN regexp_matches(dst_ip, '^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}$')
          AND list_bool_and(list_transform(string_split(dst_ip, '.'), lambda x: TRY_CAST(x AS INT) <= 255))
         THEN list_reduce(list_transform(string_split(dst_ip, '.'), lambda x: TRY_CAST(x AS BIGINT)), lambda a, b: a * 256 + b)
    END AS dst_n
  FROM flow_records f
), flagged AS (
  SELECT a.*,
    EXISTS (SELECT 1 FROM ranges r WHERE a.src_n BETWEEN r.lo AND r.hi) AS src_listed,
    EXISTS (SELECT 1 FROM ranges r WHERE a.dst_n BETWEEN r.lo AND r.hi) AS dst_listed
  FROM addr a
)
SELECT seq, object_path, start_time, end_time, src_ip, dst_ip, protocol, subnet, bytes, packets, filename FROM flagged WHERE NOT (src_listed AND dst_listed)
