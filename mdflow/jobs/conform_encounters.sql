SELECT upper(trim(source_system_cd)) AS source, ent_id AS enterprise_id, mrn AS local_id, enc_num,
  admit_dt AS admit_ts, NULL AS attending_id, TIMESTAMP '2025-01-01 00:00:00' AS loaded_dt, 'mdflow' AS loaded_by
FROM encounter_facts
