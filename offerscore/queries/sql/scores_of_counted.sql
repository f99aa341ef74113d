-- Every user of the relation "counted" with their score for every live content.
SELECT user_id, new_content,
    split_part(new_content, '_', 1)::BIGINT AS page_id,
    split_part(new_content, '_', 2)::BIGINT AS campaign_id,
    split_part(new_content, '_', 3)::BIGINT AS offer_id,
    sum(weight * affinity) AS score
FROM $weights_of_counted
JOIN $cluster_affinity USING (cluster_id)
GROUP BY user_id, new_content
