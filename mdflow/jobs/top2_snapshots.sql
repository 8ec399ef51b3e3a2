WITH d AS (SELECT DISTINCT load_dt FROM registry_snapshots)
SELECT max(load_dt) AS load_dt1, (SELECT max(load_dt) FROM d WHERE load_dt < (SELECT max(load_dt) FROM d)) AS load_dt2 FROM d
