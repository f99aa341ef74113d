WITH best AS (
    SELECT user_id, first(new_content ORDER BY round(score, 6) DESC, new_content) AS new_content
    FROM $run_scores
    GROUP BY user_id
), parts AS (
    SELECT user_id, new_content, old_content, sim * sum(weight * clicks_ratio) AS contribution
    FROM best
    JOIN $content_similarity USING (new_content)
    JOIN $user_cluster_weights w USING (user_id)
    JOIN $cluster_content_ctr r ON r.cluster_id = w.cluster_id AND r.content_id = old_content
    GROUP BY user_id, new_content, old_content, sim
)
SELECT user_id,
    row_number() OVER (
        PARTITION BY user_id ORDER BY round(contribution, 6) DESC, old_content
    )::INT AS reason_rank,
    new_content, old_content, contribution
FROM parts
WHERE contribution > 0
QUALIFY reason_rank <= 3
