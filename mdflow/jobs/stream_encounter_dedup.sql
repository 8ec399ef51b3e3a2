SELECT DISTINCT * FROM encounter_facts
