SELECT new_content, cluster_id, sum(sim * clicks_ratio) AS affinity
FROM $content_similarity
JOIN $cluster_content_ctr ON old_content = content_id
GROUP BY ALL
