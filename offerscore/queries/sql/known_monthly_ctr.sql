-- The month's clicked offers, from the events that had arrived by the end of the run date.
WITH counted AS (SELECT * FROM $month_events, run WHERE received_at::DATE <= run_date)
SELECT * FROM $tallies_of_counted WHERE clicks > 0 AND impressions > 0
