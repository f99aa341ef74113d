SELECT decile, count(*) AS pairs, sum(e.impressions)::BIGINT AS impressions,
    sum(e.clicks)::BIGINT AS clicks, sum(e.clicks) / sum(e.impressions) AS ctr,
    ctr / nullif(max(overall), 0) AS lift
FROM (
    SELECT *, sum(clicks) OVER () / sum(impressions) OVER () AS overall,
        (10 * (row_number() OVER (ORDER BY score DESC, user_id, campaign_id, offer_id) - 1)
            // count(*) OVER () + 1)::INT AS decile
    FROM $scored_outcomes
    WHERE impressions > 0
) e
GROUP BY decile
