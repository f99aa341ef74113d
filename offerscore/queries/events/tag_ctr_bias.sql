WITH counted AS $month_events,
carriers AS (
    SELECT DISTINCT campaign_id, offer_id,
        translate(lower(unnest(offer_tags)), 'áéíóú ', 'aeiou_') AS tag
    FROM $catalog_dedup
)
SELECT tag, coalesce(sum(t.clicks), 0)::BIGINT AS clicks,
    coalesce(sum(t.impressions), 0)::BIGINT AS impressions,
    sum(t.clicks) / nullif(sum(t.impressions), 0) AS plain_ctr,
    sum(t.clicks) FILTER (t.clicks > 0 AND t.impressions > 0)
        / sum(t.impressions) FILTER (t.clicks > 0 AND t.impressions > 0) AS clicked_ctr
FROM carriers
LEFT JOIN $tallies_of_counted t USING (campaign_id, offer_id)
WHERE tag IS NOT NULL
GROUP BY tag
