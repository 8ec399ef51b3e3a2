WITH newest AS (SELECT * FROM registry_snapshots WHERE load_dt = (SELECT max(load_dt) FROM registry_snapshots))
SELECT f.source_system_cd, f.enc_num, f.mrn, f.ent_id, f.filename FROM encounter_facts f
WHERE NOT EXISTS (SELECT 1 FROM newest s WHERE s.mrn = f.mrn)
