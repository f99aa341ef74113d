SELECT DISTINCT event_id, user_id, campaign_id, offer_id, event_type, created_at, event_date,
    received_at > created_at + INTERVAL 24 HOUR AS is_late
FROM $complete_events
