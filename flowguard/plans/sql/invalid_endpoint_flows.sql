-- Flow records with a source or destination that is not a well-formed IPv4 address.
WITH v AS (
  SELECT seq, src_ip, dst_ip,
    coalesce(regexp_matches(src_ip, '^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}$')
             AND list_bool_and(list_transform(string_split(src_ip, '.'), lambda x: TRY_CAST(x AS INT) <= 255)), false) AS src_valid,
    coalesce(regexp_matches(dst_ip, '^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}$')
             AND list_bool_and(list_transform(string_split(dst_ip, '.'), lambda x: TRY_CAST(x AS INT) <= 255)), false) AS dst_valid
  FROM flow_records)
SELECT * FROM v WHERE NOT src_valid OR NOT dst_valid
