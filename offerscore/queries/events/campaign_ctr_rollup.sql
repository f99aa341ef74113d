SELECT
    CASE grouping(campaign_id, offer_id, event_date)
        WHEN 0 THEN 'day' WHEN 1 THEN 'offer' WHEN 3 THEN 'campaign' ELSE 'total'
    END AS grain,
    campaign_id, offer_id, event_date,
    sum(click)::BIGINT AS clicks, sum(impression)::BIGINT AS impressions,
    count(DISTINCT user_id) AS users, sum(click) / nullif(sum(impression), 0) AS ctr
FROM $month_events
WHERE click + impression = 1
GROUP BY ROLLUP (campaign_id, offer_id, event_date)
HAVING count(*) > 0
