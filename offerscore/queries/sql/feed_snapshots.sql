-- The offers that are live on the day on which their response was fetched.
SELECT fetched_at::DATE AS snapshot_date, page_id, campaign_id, offer_id, offer_tags,
    valid_from, valid_to
FROM $accepted_offers
WHERE status IN ('LIVE', 'PAUSED', 'SCHEDULED')
    AND fetched_at::DATE::VARCHAR BETWEEN left(valid_from, 10) AND left(valid_to, 10)
