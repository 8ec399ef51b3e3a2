SELECT load_dt, mrn, upper(sha1(nullif(ssn, ''))) AS ssn_id FROM registry_snapshots
