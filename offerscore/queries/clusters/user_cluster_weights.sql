WITH counted AS $month_events
SELECT * FROM $weights_of_counted
