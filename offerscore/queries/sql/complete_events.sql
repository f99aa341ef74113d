-- The events that say who met which offer, and when.
SELECT *, created_at::DATE AS event_date,
    (event_type IS NOT DISTINCT FROM 'click')::INT AS click,
    (event_type IS NOT DISTINCT FROM 'impression')::INT AS impression
FROM $utc_events
WHERE user_id IS NOT NULL AND campaign_id IS NOT NULL AND offer_id IS NOT NULL
    AND created_at IS NOT NULL
