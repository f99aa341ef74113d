-- The run's scores, with ids as numbers.
WITH counted AS $month_events
SELECT * FROM $scores_of_counted
