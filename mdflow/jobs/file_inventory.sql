SELECT file_id, file_name, octet_length(content) AS size_bytes, modified_ts FROM inbound_files
WHERE directory = '/data/inbound/registry' AND regexp_matches(file_name, '^registry_full_\d{8}\.csv')
