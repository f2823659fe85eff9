-- Flow records whose subnet is exactly subnet-a or subnet-b.
SELECT * FROM flow_records WHERE subnet IN ('subnet-a', 'subnet-b')
