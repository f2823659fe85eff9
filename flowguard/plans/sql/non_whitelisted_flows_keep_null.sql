-- Flow records whose subnet is missing or not whitelisted.
SELECT * FROM flow_records
WHERE NOT coalesce(subnet IN ('subnet-a', 'subnet-b'), false)
