SELECT objid, active_flag,
  max(CASE WHEN authority_id = 100 THEN id_value END) AS id_100,
  max(CASE WHEN authority_id = 201 THEN id_value END) AS id_201,
  max(CASE WHEN authority_id = 202 THEN id_value END) AS id_202,
  max(CASE WHEN authority_id = 301 THEN id_value END) AS id_301,
  max(CASE WHEN authority_id = 302 THEN id_value END) AS id_302,
  max(CASE WHEN authority_id = 303 THEN id_value END) AS id_303,
  max(CASE WHEN authority_id = 400 THEN id_value END) AS id_400,
  max(CASE WHEN authority_id = 900 THEN id_value END) AS id_900
FROM person_identifiers GROUP BY objid, active_flag
