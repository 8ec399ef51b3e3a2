SELECT * FROM person_names
