SELECT concat_ws('|', coalesce(CAST(record_num AS VARCHAR), ''), coalesce(ent_id, ''), coalesce(mrn, ''), coalesce(phone, ''), coalesce(email_address, ''), coalesce(phone_business, ''), coalesce(phone_cell, ''), coalesce(ethnicity, ''), coalesce(primary_language, ''), coalesce(race, ''), coalesce(emerg_contact_name, ''), coalesce(emerg_contact_phone, ''), coalesce(strftime(updated_ts, '%Y-%m-%d %H:%M:%S'), '')) AS line FROM person_contacts
