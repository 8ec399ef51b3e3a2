SELECT objid, nullif(concat_ws('', nullif(last_name, ''), nullif(first_name, ''), nullif(middle_name, '')), '') AS full FROM person_names
