SELECT * FROM inbound_files
