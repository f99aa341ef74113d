WITH run AS (SELECT DATE '2024-01-21' AS run_date), snapshots AS $next_day_snapshots
SELECT * FROM $publish_user_scores
