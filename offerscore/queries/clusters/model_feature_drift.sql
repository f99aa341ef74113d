WITH seen AS (
    SELECT tag, count(*) FILTER (ctr > 0) AS engaged, avg(ctr) AS mean
    FROM $user_tag_matrix
    GROUP BY tag
), known AS (SELECT tag, max(weight) AS max_weight FROM cluster_model GROUP BY tag)
SELECT tag,
    CASE
        WHEN mean IS NULL THEN 'model_only' WHEN max_weight IS NULL THEN 'profile_only' ELSE 'both'
    END AS found_in,
    coalesce(engaged, 0) AS engaged_users, coalesce(mean, 0) AS mean_ctr, max_weight
FROM seen
FULL JOIN known USING (tag)
