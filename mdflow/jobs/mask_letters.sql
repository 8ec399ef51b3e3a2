SELECT objid, last_name, translate(upper(nullif(last_name, '')), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'ZYXWVUTSRQPONMLKJIHGFEDCBA') AS masked FROM person_names
