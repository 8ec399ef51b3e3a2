WITH nm AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY objid
         ORDER BY created_ts DESC NULLS LAST, last_name ASC NULLS LAST, first_name ASC NULLS LAST) AS rn
  FROM person_names WHERE name_type = 'L' AND current_flag = 1) WHERE rn = 1
), ids AS (
  SELECT objid, min(CASE WHEN authority_id = 100 THEN nullif(id_value, '') END) AS id_100,
    min(CASE WHEN authority_id = 201 THEN nullif(id_value, '') END) AS id_201,
    min(CASE WHEN authority_id = 202 THEN nullif(id_value, '') END) AS id_202,
    min(CASE WHEN authority_id = 301 THEN nullif(id_value, '') END) AS id_301,
    min(CASE WHEN authority_id = 302 THEN nullif(id_value, '') END) AS id_302,
    min(CASE WHEN authority_id = 303 THEN nullif(id_value, '') END) AS id_303,
    min(CASE WHEN authority_id = 400 THEN nullif(id_value, '') END) AS id_400
  FROM person_identifiers GROUP BY objid
)
SELECT p.objid, p.ent_id, nm.last_name, nm.first_name, p.birth_date, ids.id_100, ids.id_201, ids.id_202, ids.id_301, ids.id_302, ids.id_303, ids.id_400
FROM persons p LEFT JOIN nm ON nm.objid = p.objid LEFT JOIN ids ON ids.objid = p.objid
