WITH loads AS (SELECT DISTINCT load_dt FROM registry_snapshots ORDER BY load_dt DESC LIMIT 2),
n AS (SELECT * FROM registry_snapshots WHERE load_dt = (SELECT max(load_dt) FROM loads)),
p AS (SELECT * FROM registry_snapshots WHERE load_dt = (SELECT min(load_dt) FROM loads)
      AND (SELECT count(*) FROM loads) = 2)
SELECT n.mrn, n.last_name, n.first_name, n.middle_name, n.gender, n.dob, n.address1, n.address2, n.city, n.state, n.zip, n.phone, n.ssn, n.last_update_dt, n.alias_name, 'I' AS chg_type FROM n
WHERE n.mrn IS NOT NULL AND NOT EXISTS (SELECT 1 FROM p WHERE p.mrn = n.mrn)
UNION ALL
SELECT n.mrn, n.last_name, n.first_name, n.middle_name, n.gender, n.dob, n.address1, n.address2, n.city, n.state, n.zip, n.phone, n.ssn, n.last_update_dt, n.alias_name, 'U' FROM n JOIN p ON p.mrn = n.mrn
WHERE n.last_name IS DISTINCT FROM p.last_name OR n.first_name IS DISTINCT FROM p.first_name OR n.middle_name IS DISTINCT FROM p.middle_name OR n.gender IS DISTINCT FROM p.gender OR n.dob IS DISTINCT FROM p.dob OR n.address1 IS DISTINCT FROM p.address1 OR n.address2 IS DISTINCT FROM p.address2 OR n.city IS DISTINCT FROM p.city OR n.state IS DISTINCT FROM p.state OR n.zip IS DISTINCT FROM p.zip OR n.phone IS DISTINCT FROM p.phone OR n.ssn IS DISTINCT FROM p.ssn OR n.last_update_dt IS DISTINCT FROM p.last_update_dt OR n.alias_name IS DISTINCT FROM p.alias_name
