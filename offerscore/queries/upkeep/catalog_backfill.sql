WITH ingested AS $feed_snapshots
SELECT * FROM ingested
UNION ALL BY NAME
SELECT * FROM offer_snapshots WHERE snapshot_date NOT IN (SELECT snapshot_date FROM ingested)
