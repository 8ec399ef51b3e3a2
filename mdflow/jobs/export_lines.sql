SELECT row_number() OVER (ORDER BY enc_num ASC NULLS LAST, filename ASC NULLS LAST, line) AS pos, line FROM (
  SELECT enc_num, filename, coalesce(enc_num, '') || '|' || coalesce(source_system_cd, '') || '|' || coalesce(filename, '') AS line
  FROM encounter_facts)
