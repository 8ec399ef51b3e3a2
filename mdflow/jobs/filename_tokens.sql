SELECT enc_num, filename, nullif(split_part(filename, '_', 3), '') AS token FROM encounter_facts
