SELECT p.objid, p.ent_id, n.last_name, n.first_name, a.street, a.city, a.state_code_id, a.zip
FROM persons p
LEFT JOIN person_names n ON n.objid = p.objid AND n.name_type = 'L' AND n.current_flag = 1
LEFT JOIN person_addresses a ON a.objid = p.objid AND a.addr_type = 'Home' AND a.current_flag = 1
