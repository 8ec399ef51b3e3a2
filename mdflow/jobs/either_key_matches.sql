WITH newest AS (SELECT * FROM registry_snapshots WHERE load_dt = (SELECT max(load_dt) FROM registry_snapshots))
SELECT f.enc_num, f.mrn AS fact_mrn, f.ssn AS fact_ssn, m.mrn AS master_mrn, m.ssn AS master_ssn,
  CASE WHEN f.mrn = m.mrn AND f.ssn = m.ssn THEN 'BOTH' WHEN f.mrn = m.mrn THEN 'LOCAL'
       WHEN f.ssn = m.ssn THEN 'SSN' END AS matched_by
FROM encounter_facts f LEFT JOIN newest m ON f.mrn = m.mrn OR f.ssn = m.ssn
