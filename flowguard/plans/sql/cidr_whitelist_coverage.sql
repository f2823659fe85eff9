-- Per valid CIDR whitelist entry: flows with a source or destination inside it and the distinct
-- addresses inside it; entries nothing matched get zeros.
WITH parts AS (
  SELECT entry_id, value, string_split(replace(value, '/', '.'), '.') AS p FROM whitelist
  WHERE kind = 'cidr'
    AND regexp_matches(value, '^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}/[0-9]{1,2}$')
), entries AS (
  SELECT entry_id, value,
         TRY_CAST(p[1] AS BIGINT) * 16777216 + TRY_CAST(p[2] AS BIGINT) * 65536 + TRY_CAST(p[3] AS BIGINT) * 256 + TRY_CAST(p[4] AS BIGINT) AS net,
         TRY_CAST(p[5] AS BIGINT) AS bits
  FROM parts
  WHERE TRY_CAST(p[1] AS INT) <= 255 AND TRY_CAST(p[2] AS INT) <= 255 AND TRY_CAST(p[3] AS INT) <= 255 AND TRY_CAST(p[4] AS INT) <= 255
    AND TRY_CAST(p[5] AS INT) <= 32
), ranges AS (
  SELECT entry_id, value, net - net % (1::BIGINT << (32 - bits)) AS lo,
         net - net % (1::BIGINT << (32 - bits)) + (1::BIGINT << (32 - bits)) - 1 AS hi
  FROM entries
), addrs AS (
  SELECT seq, addr FROM flow_records, unnest([src_ip, dst_ip]) AS t(addr)
), nums AS (
  SELECT seq, addr,
    CASE WHEN regexp_matches(addr, '^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}$')
          AND list_bool_and(list_transform(string_split(addr, '.'), lambda x: TRY_CAST(x AS INT) <= 255))
         THEN list_reduce(list_transform(string_split(addr, '.'), lambda x: TRY_CAST(x AS BIGINT)), lambda a, b: a * 256 + b)
    END AS n
  FROM addrs
), hits AS (
  SELECT r.entry_id, count(DISTINCT n.seq) AS flows, count(DISTINCT n.addr) AS addresses
  FROM ranges r JOIN nums n ON n.n BETWEEN r.lo AND r.hi
  GROUP BY r.entry_id
)
SELECT r.entry_id, r.value, coalesce(h.flows, 0) AS flows, coalesce(h.addresses, 0) AS addresses
FROM ranges r LEFT JOIN hits h USING (entry_id)
