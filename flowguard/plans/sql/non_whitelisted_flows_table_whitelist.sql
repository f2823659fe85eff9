-- Flow records whose present subnet equals no subnet entry of the whitelist table.
SELECT f.* FROM flow_records f
WHERE f.subnet IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM whitelist w
                  WHERE w.kind = 'subnet' AND w.value IS NOT NULL AND w.value = f.subnet)
