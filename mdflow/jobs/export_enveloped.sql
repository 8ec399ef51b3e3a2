SELECT 1 AS pos, 'ENTHDR|01|3.0' AS line UNION ALL SELECT 2, 'STAGEHDR|CONTACTS'
UNION ALL SELECT 2 + row_number() OVER (), concat_ws('|', 'STAGEDATA', 'PERSON_CONTACT', coalesce(CAST(record_num AS VARCHAR), ''), coalesce(ent_id, ''), coalesce(mrn, ''), coalesce(phone, ''), coalesce(email_address, ''), coalesce(phone_business, ''), coalesce(phone_cell, ''), coalesce(ethnicity, ''), coalesce(primary_language, ''), coalesce(race, ''), coalesce(emerg_contact_name, ''), coalesce(emerg_contact_phone, ''), coalesce(strftime(updated_ts, '%Y-%m-%d %H:%M:%S'), '')) FROM person_contacts
