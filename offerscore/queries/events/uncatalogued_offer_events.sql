SELECT campaign_id, offer_id, count(*) AS event_count, count(DISTINCT user_id) AS users,
    sum(click)::BIGINT AS clicks, sum(impression)::BIGINT AS impressions,
    EXISTS (
        SELECT 1 FROM snapshots s, run
        WHERE snapshot_date = run_date AND s.campaign_id = e.campaign_id AND s.offer_id = e.offer_id
    ) AS is_new
FROM $month_events e
ANTI JOIN $catalog_dedup USING (campaign_id, offer_id)
GROUP BY campaign_id, offer_id
