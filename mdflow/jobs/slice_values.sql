WITH a AS (SELECT objid, nullif(street, '') AS s FROM person_addresses)
SELECT objid, CAST(length(s) AS INTEGER) AS street_len, CAST(instr(s, ' ') AS INTEGER) AS first_space,
  CASE WHEN instr(s, ' ') > 1 THEN substr(s, 1, instr(s, ' ') - 1) END AS house,
  rpad(s, 60, ' ') AS padded, substr(s, 1, 4000) AS short_street
FROM a
