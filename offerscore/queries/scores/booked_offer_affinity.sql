WITH ratios AS $cluster_content_ctr,
sums AS (
    SELECT s.content_id, cluster_id, sum(sim * clicks_ratio) AS total, sum(sim) AS total_sim
    FROM $feed_past_similarity s
    JOIN ratios ON old_content = ratios.content_id
    GROUP BY ALL
)
SELECT content_id, cluster_id, coalesce(total, 0) AS affinity, total / total_sim AS mean_ratio
FROM (SELECT DISTINCT content_id FROM $feed_tag_cells)
CROSS JOIN (SELECT DISTINCT cluster_id FROM ratios)
LEFT JOIN sums USING (content_id, cluster_id)
