-- Flow records with a present subnet that is not whitelisted.
SELECT * FROM flow_records
WHERE subnet IS NOT NULL AND subnet NOT IN ('subnet-a', 'subnet-b')
