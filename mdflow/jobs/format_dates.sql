SELECT mrn, strftime(dob, '%m-%d-%Y') AS dob_us, strftime(dob, '%m/%d/%Y') AS dob_slash,
  strftime(dob, '%Y-%m-%d') AS dob_iso, strftime(dob, '%Y%m%d') AS dob_compact,
  strftime(load_dt, '%Y%m%d%H%M') AS load_min, strftime(load_dt, '%Y%m%d%H%M%S') AS load_sec,
  strftime(last_update_dt, '%m-%d-%Y %H:%M:%S') AS upd
FROM registry_snapshots
