-- Each flow record's object base name beside the name written in the record.
SELECT seq, regexp_extract(object_path, '[^/]*$') AS filename, filename AS record_filename
FROM flow_records
