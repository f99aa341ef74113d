SELECT * FROM $feed_snapshots WHERE snapshot_date = DATE '2024-01-24'
