SELECT user_id, campaign_id, offer_id,
    sum(click)::BIGINT AS clicks, sum(impression)::BIGINT AS impressions,
    sum(click) / sum(impression) AS ctr, max(created_at) FILTER (click = 1) AS last_click_at
FROM $complete_events
GROUP BY user_id, campaign_id, offer_id
HAVING clicks > 0 AND impressions > 0
