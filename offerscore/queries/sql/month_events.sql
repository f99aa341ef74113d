-- The complete events of the month that ends on the run date.
SELECT e.*
FROM $complete_events e, run
WHERE event_date > run_date - INTERVAL 1 MONTH AND event_date <= run_date
