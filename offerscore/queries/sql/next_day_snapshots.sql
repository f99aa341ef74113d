-- The stored snapshots, with the freshly ingested one in place of the run date's.
SELECT s.* FROM offer_snapshots s, run WHERE snapshot_date <> run_date
UNION ALL BY NAME
SELECT s.* FROM $feed_snapshots s, run WHERE snapshot_date = run_date
