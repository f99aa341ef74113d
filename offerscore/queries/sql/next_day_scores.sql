-- The scores of a whole run that starts from the feed.
WITH run AS (SELECT DATE '2024-01-21' AS run_date), snapshots AS $next_day_snapshots
SELECT * FROM $run_scores
