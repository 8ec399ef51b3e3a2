SELECT a.objid, sx.code AS sex, st.code AS state, a.street
FROM person_addresses a JOIN persons p ON p.objid = a.objid
LEFT JOIN code_values sx ON sx.code_id = p.sex_code_id AND sx.category = 'SEX'
LEFT JOIN code_values st ON st.code_id = a.state_code_id AND st.category = 'STATE'
