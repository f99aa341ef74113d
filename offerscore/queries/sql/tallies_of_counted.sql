-- Clicks and impressions per user and offer, over the events in the relation "counted".
SELECT user_id, campaign_id, offer_id,
    sum(click)::BIGINT AS clicks, sum(impression)::BIGINT AS impressions
FROM counted
GROUP BY ALL
