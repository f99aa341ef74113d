WITH clickers AS (
    SELECT *, count(*) OVER (PARTITION BY campaign_id, offer_id) AS users
    FROM (SELECT DISTINCT user_id, campaign_id, offer_id FROM $month_events WHERE click = 1)
)
SELECT a.campaign_id AS campaign_a, a.offer_id AS offer_a,
    b.campaign_id AS campaign_b, b.offer_id AS offer_b,
    count(*) AS shared_users, count(*) / sqrt(max(a.users) * max(b.users)) AS sim
FROM clickers a
JOIN clickers b
    ON a.user_id = b.user_id AND (a.campaign_id, a.offer_id) < (b.campaign_id, b.offer_id)
GROUP BY 1, 2, 3, 4
