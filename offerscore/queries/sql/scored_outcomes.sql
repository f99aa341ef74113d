-- Each user's best rounded score per offer, with what they did in the following week.
WITH later AS (WITH counted AS $later_events SELECT * FROM $tallies_of_counted)
SELECT user_id, campaign_id, offer_id, score,
    coalesce(clicks, 0) AS clicks, coalesce(impressions, 0) AS impressions
FROM (
    SELECT user_id, campaign_id, offer_id, round(max(score), 6) AS score
    FROM $run_scores
    GROUP BY ALL
)
LEFT JOIN later USING (user_id, campaign_id, offer_id)
