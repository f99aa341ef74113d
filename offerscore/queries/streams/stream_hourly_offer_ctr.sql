SELECT date_trunc('hour', created_at) AS hour_start, campaign_id, offer_id,
    sum(click)::BIGINT AS clicks, sum(impression)::BIGINT AS impressions,
    sum(click) / nullif(sum(impression), 0) AS ctr
FROM $timely_events
WHERE click + impression = 1
GROUP BY 1, 2, 3
