SELECT file_id, directory, file_name, modified_ts FROM inbound_files
WHERE modified_ts < TIMESTAMP '2025-01-01 00:00:00' - to_days(CASE directory
  WHEN '/data/inbound/calc' THEN 21 WHEN '/data/inbound/registry' THEN 21 WHEN '/data/inbound/person_list' THEN 180 END)
