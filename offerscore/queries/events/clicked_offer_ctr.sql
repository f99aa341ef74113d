WITH counted AS $month_events
SELECT *, clicks / impressions AS ctr
FROM $tallies_of_counted
WHERE clicks > 0 AND impressions > 0
