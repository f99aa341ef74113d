SELECT event_id, user_id, campaign_id, offer_id, event_type, created_at, page_path
FROM $month_events
