SELECT user_id, campaign_id, offer_id, event_type, count(event_type) AS total_events
FROM $month_events
GROUP BY ALL
