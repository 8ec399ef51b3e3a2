WITH c AS (SELECT app_schema, upper(parameter) AS parameter, value, chg_date, description FROM param_changes),
ranked AS (SELECT *, row_number() OVER (PARTITION BY app_schema, parameter
           ORDER BY chg_date DESC, value DESC NULLS LAST, description DESC NULLS LAST) AS rn FROM c),
d AS (SELECT app_schema, parameter, description FROM (
        SELECT *, row_number() OVER (PARTITION BY app_schema, parameter
               ORDER BY chg_date DESC, value DESC NULLS LAST, description DESC NULLS LAST) AS rn
        FROM c WHERE description IS NOT NULL) WHERE rn = 1)
SELECT r.app_schema, r.parameter, r.value, r.chg_date, d.description
FROM ranked r LEFT JOIN d ON d.app_schema = r.app_schema AND d.parameter = r.parameter WHERE r.rn = 1
