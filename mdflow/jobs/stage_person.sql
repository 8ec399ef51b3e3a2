WITH stage AS (
  SELECT i.objid, p.ent_id, nullif(i.id_value, '') AS id_value, nullif(i.id_type, '') AS id_type, i.authority_id,
         nullif(n.last_name, '') AS last_name, nullif(n.first_name, '') AS first_name, nullif(n.middle_name, '') AS middle_name, nullif(sx.code, '') AS sex,
         p.birth_date, nullif(a.street, '') AS street, nullif(a.other_designation, '') AS other_designation, nullif(a.city, '') AS city,
         nullif(st.code, '') AS state, nullif(a.zip, '') AS zip
  FROM person_identifiers i
  JOIN persons p ON p.objid = i.objid AND p.active_flag = 1 AND p.pseudo_person_flag = 0
  LEFT JOIN person_names n ON n.objid = p.objid AND n.name_type = 'L' AND n.current_flag = 1
  LEFT JOIN person_addresses a ON a.objid = p.objid AND a.addr_type = 'Home' AND a.current_flag = 1
  LEFT JOIN code_values sx ON sx.code_id = p.sex_code_id AND sx.category = 'SEX'
  LEFT JOIN code_values st ON st.code_id = a.state_code_id AND st.category = 'STATE'
  WHERE i.active_flag = 1 AND i.authority_id IN (100, 201, 202, 301, 302, 303, 400)
)
SELECT * FROM stage
