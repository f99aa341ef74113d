SELECT event_date, user_id, campaign_id, offer_id,
    sum(click)::BIGINT AS clicks, sum(impression)::BIGINT AS impressions
FROM (SELECT DISTINCT * FROM $complete_events WHERE click + impression = 1)
GROUP BY ALL
