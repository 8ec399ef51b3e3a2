SELECT p.objid, p.ent_id, c.record_num, c.phone, c.email_address, c.primary_language
FROM persons p LEFT JOIN (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ent_id ORDER BY record_num) AS rn
                 FROM person_contacts WHERE ent_id IS NOT NULL) WHERE rn = 1) c ON c.ent_id = p.ent_id
