WITH scores AS (
    SELECT *, rank() OVER (PARTITION BY user_id, page_id ORDER BY score DESC)::INT AS offer_rank
    FROM $serving_store_parse
), in_force AS (
    SELECT DISTINCT event_id AS impression_id, user_id, campaign_id, offer_id
    FROM $complete_events
    JOIN $utc_store ON store_key = user_id::VARCHAR
    WHERE impression = 1 AND user_id IN (SELECT user_id FROM scores)
        AND created_at >= expires_at - INTERVAL 104400 SECOND AND created_at < expires_at
)
SELECT impression_id, user_id, campaign_id, offer_id, page_id, offer_rank, score,
    coalesce(impression_id IN (SELECT impression_id FROM $click_attribution), false) AS clicked
FROM in_force
LEFT JOIN scores USING (user_id, campaign_id, offer_id)
QUALIFY row_number() OVER (PARTITION BY impression_id ORDER BY offer_rank, page_id) = 1
