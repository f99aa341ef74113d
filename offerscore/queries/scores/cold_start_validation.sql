WITH estimates AS (
    SELECT cluster_id, split_part(content_id, '_', 2)::BIGINT AS campaign_id,
        split_part(content_id, '_', 3)::BIGINT AS offer_id, round(max(affinity), 6) AS estimate
    FROM $booked_offer_affinity
    GROUP BY ALL
), cases AS (
    SELECT cluster_id, campaign_id, offer_id, estimate,
        sum(click) AS clicks, sum(impression) AS impressions, clicks / impressions AS rate
    FROM $later_events
    JOIN $assign_user_clusters USING (user_id)
    JOIN estimates USING (cluster_id, campaign_id, offer_id)
    ANTI JOIN $catalog_dedup USING (campaign_id, offer_id)
    GROUP BY 1, 2, 3, 4
    HAVING impressions > 0
), ranked AS (
    SELECT *,
        rank() OVER (PARTITION BY cluster_id ORDER BY estimate)
            + (count(*) OVER (PARTITION BY cluster_id, estimate) - 1) / 2 AS x,
        rank() OVER (PARTITION BY cluster_id ORDER BY rate)
            + (count(*) OVER (PARTITION BY cluster_id, rate) - 1) / 2 AS y
    FROM cases
)
SELECT cluster_id, count(*) AS offers, sum(clicks)::BIGINT AS clicks,
    sum(impressions)::BIGINT AS impressions,
    if(min(x) < max(x) AND min(y) < max(y), round(corr(x, y), 9), NULL) AS rank_correlation
FROM ranked
GROUP BY cluster_id
