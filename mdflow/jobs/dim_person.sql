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
),
master AS (
  SELECT ent_id, last_name, first_name, middle_name, sex, birth_date, street, other_designation, city, state, zip,
         max(CASE WHEN authority_id = 100 THEN id_value END) AS ssn, max(CASE WHEN authority_id = 201 THEN id_value END) AS legacy_id_1, max(CASE WHEN authority_id = 202 THEN id_value END) AS legacy_id_2,
         coalesce(max(CASE WHEN authority_id = 301 THEN id_value END), max(CASE WHEN authority_id = 302 THEN id_value END), max(CASE WHEN authority_id = 303 THEN id_value END)) AS secondary_id, max(CASE WHEN authority_id = 400 THEN id_value END) AS target_id
  FROM stage
  GROUP BY ent_id, last_name, first_name, middle_name, sex, birth_date, street, other_designation, city, state, zip
),
first_contact AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ent_id ORDER BY record_num) AS rn
                 FROM person_contacts WHERE ent_id IS NOT NULL) WHERE rn = 1
),
enriched AS (
  SELECT m.*, nullif(c.phone, '') AS phone, nullif(c.email_address, '') AS email_address, nullif(c.phone_business, '') AS phone_business, nullif(c.phone_cell, '') AS phone_cell, nullif(c.ethnicity, '') AS ethnicity, nullif(c.primary_language, '') AS primary_language, nullif(c.race, '') AS race, nullif(c.emerg_contact_name, '') AS emerg_contact_name, nullif(c.emerg_contact_phone, '') AS emerg_contact_phone
  FROM master m LEFT JOIN first_contact c ON c.ent_id = m.ent_id
),
dim AS (
  SELECT ent_id, last_name, first_name, middle_name, sex, birth_date, street, other_designation, city, state, zip, ssn, legacy_id_1, legacy_id_2, secondary_id, target_id, phone, email_address, phone_business, phone_cell, ethnicity, primary_language, race, emerg_contact_name, emerg_contact_phone FROM enriched WHERE NOT (
      (legacy_id_1 IS NULL AND legacy_id_2 IS NULL AND secondary_id IS NULL)
      OR (first_name IS NULL AND last_name IS NULL)
      OR regexp_matches(coalesce(first_name, '') || coalesce(last_name, ''), '[0-9]')
      OR upper(coalesce(last_name, '') || '#' || coalesce(first_name, '') || '#' || coalesce(middle_name, '')) LIKE '%DO NOT USE%'
      OR upper(coalesce(last_name, '') || '#' || coalesce(first_name, '') || '#' || coalesce(middle_name, '')) LIKE '%BLOOD BANK%'
      OR upper(coalesce(last_name, '') || '#' || coalesce(first_name, '') || '#' || coalesce(middle_name, '')) LIKE '%BLOODBANK%'
      OR upper(coalesce(last_name, '') || '#' || coalesce(first_name, '') || '#' || coalesce(middle_name, '')) LIKE '%REFUND%'
      OR upper(coalesce(last_name, '') || '#' || coalesce(first_name, '') || '#' || coalesce(middle_name, '')) LIKE '%UNKNOWN%'
      OR upper(coalesce(last_name, '') || '#' || coalesce(first_name, '') || '#' || coalesce(middle_name, '')) LIKE '%CONFIDENTIAL%'
      OR last_name = 'TEST')
)
SELECT * FROM dim
