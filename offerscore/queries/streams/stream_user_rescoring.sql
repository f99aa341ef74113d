WITH counted AS $open_ended_events,
nearest AS (
    SELECT user_id, first(cluster_id ORDER BY distance, cluster_id) AS cluster_id
    FROM $weights_of_counted
    GROUP BY user_id
)
SELECT user_id, cluster_id, new_content AS best_content, score
FROM $scores_of_counted
JOIN nearest USING (user_id)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY round(score, 6) DESC, new_content) = 1
