WITH earlier AS (WITH counted AS $month_events SELECT * FROM $tag_rates_of_counted),
latest AS (WITH counted AS $open_ended_events SELECT * FROM $tag_rates_of_counted),
changed AS (SELECT user_id FROM (FROM latest EXCEPT FROM earlier) WHERE tag IS NOT NULL),
refreshed AS (
    WITH counted AS $open_ended_events,
    scores AS (SELECT * FROM $scores_of_counted WHERE user_id IN (FROM changed))
    SELECT * FROM $entries_of_scores
)
SELECT store_key, store_value, run_date + INTERVAL 8 DAY + INTERVAL 104400 SECOND AS expires_at
FROM refreshed, run
UNION ALL
SELECT * FROM $publish_user_scores WHERE store_key NOT IN (SELECT store_key FROM refreshed)
