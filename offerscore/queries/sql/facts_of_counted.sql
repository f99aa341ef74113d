-- Every user of the relation "counted" with every past content.
WITH tallies AS $tallies_of_counted,
clicked AS (SELECT * FROM tallies WHERE clicks > 0 AND impressions > 0)
SELECT user_id, page_id, campaign_id, offer_id, offer_tags,
    coalesce(clicks, 0) AS clicks, coalesce(impressions, 0) AS impressions,
    coalesce(clicked.clicks / clicked.impressions, 0) AS ctr
FROM (SELECT DISTINCT user_id FROM tallies)
CROSS JOIN $catalog_dedup
LEFT JOIN clicked USING (user_id, campaign_id, offer_id)
