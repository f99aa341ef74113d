-- The complete events of the week after the run date.
SELECT e.*
FROM $complete_events e, run
WHERE event_date BETWEEN run_date + 1 AND run_date + 7
