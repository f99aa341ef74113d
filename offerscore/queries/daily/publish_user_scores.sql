WITH scores AS $user_offer_scores, entries AS $entries_of_scores
SELECT store_key, store_value, run_date + INTERVAL 6 HOUR + INTERVAL 104400 SECOND AS expires_at
FROM entries, run
UNION ALL
SELECT store_key, store_value, expires_at
FROM $utc_store, run
WHERE store_key NOT IN (SELECT store_key FROM entries)
    AND (expires_at IS NULL OR expires_at > run_date + INTERVAL 6 HOUR)
