WITH counted AS $open_ended_events
SELECT * FROM $tag_rates_of_counted WHERE tag IS NOT NULL AND ctr IS NOT NULL
