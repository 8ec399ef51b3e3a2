WITH newest AS (SELECT * FROM registry_snapshots WHERE load_dt = (SELECT max(load_dt) FROM registry_snapshots))
SELECT * FROM registry_snapshots
UNION ALL SELECT load_dt + INTERVAL 1 DAY, * EXCLUDE (load_dt) FROM newest
