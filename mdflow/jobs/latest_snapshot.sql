WITH newest AS (SELECT * FROM registry_snapshots WHERE load_dt = (SELECT max(load_dt) FROM registry_snapshots))
SELECT * FROM newest
