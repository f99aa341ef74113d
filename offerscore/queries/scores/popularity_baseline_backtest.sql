WITH places AS (
    SELECT campaign_id, offer_id, row_number() OVER (
        ORDER BY coalesce(sum(click) / nullif(sum(impression), 0), 0) DESC, campaign_id, offer_id
    ) AS place
    FROM (SELECT DISTINCT campaign_id, offer_id FROM $run_scores)
    LEFT JOIN $month_events USING (campaign_id, offer_id)
    GROUP BY campaign_id, offer_id
), baseline AS (
    SELECT user_id, min(place) AS baseline_first_hit_rank,
        count(*) FILTER (place <= 10) AS baseline_hits_at_10,
        sum(if(place <= 10, 1 / log2(place + 1), 0))
            / list_sum(list_transform(range(least(count(*), 10)), lambda i: 1 / log2(i + 2)))
            AS baseline_ndcg_at_10
    FROM (SELECT DISTINCT user_id, campaign_id, offer_id FROM $later_events WHERE click = 1)
    JOIN places USING (campaign_id, offer_id)
    GROUP BY user_id
)
SELECT user_id, relevant, baseline_first_hit_rank, baseline_hits_at_10, baseline_ndcg_at_10,
    first_hit_rank AS model_first_hit_rank, hits_at_10 AS model_hits_at_10,
    ndcg_at_10 AS model_ndcg_at_10
FROM $ranking_backtest
JOIN baseline USING (user_id)
