WITH once AS (SELECT DISTINCT * FROM $complete_events)
SELECT c.event_id AS click_id, c.user_id, c.campaign_id, c.offer_id, i.event_id AS impression_id,
    epoch_us(c.created_at) - epoch_us(i.created_at) AS delay_micros
FROM (SELECT * FROM once WHERE click = 1) c
LEFT JOIN (SELECT * FROM once WHERE impression = 1) i
    ON c.user_id = i.user_id AND c.campaign_id = i.campaign_id AND c.offer_id = i.offer_id
    AND i.created_at BETWEEN c.created_at - INTERVAL 30 MINUTE AND c.created_at
QUALIFY row_number() OVER (PARTITION BY c.event_id ORDER BY i.created_at DESC, i.event_id DESC) = 1
