SELECT objid, last_name, translate(nullif(last_name, ''), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS upper_name FROM person_names
