WITH once AS $timely_events
SELECT i.event_id AS impression_id, i.user_id, i.campaign_id, i.offer_id,
    count(c.event_id) AS clicks, min(c.created_at) AS first_click_at
FROM (SELECT * FROM once WHERE impression = 1) i
LEFT JOIN (SELECT * FROM once WHERE click = 1) c
    ON c.user_id = i.user_id AND c.campaign_id = i.campaign_id AND c.offer_id = i.offer_id
    AND c.created_at BETWEEN i.created_at AND i.created_at + INTERVAL 30 MINUTE
GROUP BY 1, 2, 3, 4
