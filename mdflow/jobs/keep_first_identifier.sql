SELECT objid, id_value, id_type, authority_id, active_flag FROM (
  SELECT *, row_number() OVER (PARTITION BY objid, authority_id
         ORDER BY CASE WHEN active_flag = 1 THEN 0 ELSE 1 END, id_value ASC NULLS LAST) AS rn
  FROM person_identifiers) WHERE rn = 1
