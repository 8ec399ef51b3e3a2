WITH c AS (SELECT code_id, nullif(code, '') AS v FROM code_values)
SELECT code_id, CASE WHEN v IS NULL THEN NULL WHEN strpos(v, '"') = 0 THEN '"' || upper(v) || '"'
  WHEN length(v) >= 2 AND v LIKE '"%"' AND strpos(substr(v, 2, length(v) - 2), '"') = 0 THEN v
  ELSE error('misplaced quote') END AS quoted FROM c
