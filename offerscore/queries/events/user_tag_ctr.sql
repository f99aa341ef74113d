WITH counted AS $month_events
SELECT user_id, tag, ctr, run_date AS exec_date FROM $tag_rates_of_counted, run
