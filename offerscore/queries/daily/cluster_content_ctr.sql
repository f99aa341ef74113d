SELECT cluster_id, page_id || '_' || campaign_id || '_' || offer_id AS content_id,
    count(*) AS members, sum(impressions)::BIGINT AS total_impressions,
    sum(clicks)::BIGINT AS total_clicks,
    coalesce(sum(clicks) / nullif(sum(impressions), 0), 0) AS clicks_ratio
FROM $assign_user_clusters
JOIN $monthly_ctr_facts USING (user_id)
GROUP BY 1, 2
