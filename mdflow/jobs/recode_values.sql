SELECT mrn, gender, CASE gender WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'Unknown' END AS gender_label
FROM registry_snapshots
