WITH earlier AS (
    WITH run AS (SELECT DATE '2024-01-19' AS run_date) SELECT * FROM $known_monthly_ctr
)
SELECT user_id, campaign_id, offer_id,
    CASE
        WHEN earlier.clicks IS NULL THEN 'insert' WHEN later.clicks IS NULL THEN 'delete'
        ELSE 'update'
    END AS action,
    later.clicks, later.impressions, later.clicks / later.impressions AS ctr
FROM earlier
FULL JOIN $known_monthly_ctr later USING (user_id, campaign_id, offer_id)
WHERE (earlier.clicks, earlier.impressions) IS DISTINCT FROM (later.clicks, later.impressions)
