-- The complete events from the start of the run date's month on.
SELECT e.*
FROM $complete_events e, run
WHERE event_date > run_date - INTERVAL 1 MONTH
