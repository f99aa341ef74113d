SELECT user_id, count(*) AS relevant, min(place) AS first_hit_rank,
    count(*) FILTER (place <= 10) AS hits_at_10,
    sum(if(place <= 10, 1 / log2(place + 1), 0))
        / list_sum(list_transform(range(least(count(*), 10)), lambda i: 1 / log2(i + 2)))
        AS ndcg_at_10
FROM (
    SELECT *,
        row_number() OVER (PARTITION BY user_id ORDER BY score DESC, campaign_id, offer_id) AS place
    FROM $scored_outcomes
)
WHERE clicks > 0
GROUP BY user_id
