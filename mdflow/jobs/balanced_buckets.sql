WITH w AS (SELECT file_id, octet_length(content) AS weight FROM inbound_files),
s AS (SELECT file_id, weight, sum(weight) OVER (ORDER BY file_id) AS cum, sum(weight) OVER () AS total FROM w)
SELECT file_id, weight, CAST(CASE WHEN total = 0 OR 100 * cum - 1 < 0 THEN 0
  ELSE ((100 * cum - 1) * 4) // (100 * total) END AS INTEGER) AS bucket FROM s
