WITH points AS MATERIALIZED (
    SELECT user_id, cluster_id, list(ctr ORDER BY tag) AS point
    FROM $user_tag_matrix
    JOIN $assign_user_clusters USING (user_id)
    GROUP BY ALL
), means AS (
    SELECT u.user_id, u.cluster_id, v.cluster_id AS other,
        avg(pow(list_distance(u.point, v.point), 2)) AS gap
    FROM points u, points v
    WHERE u.user_id <> v.user_id
    GROUP BY ALL
), sides AS (
    SELECT user_id, min(gap) FILTER (other = cluster_id) AS a,
        min(gap) FILTER (other <> cluster_id) AS b
    FROM means
    GROUP BY user_id
)
SELECT cluster_id, count(*) AS members,
    avg(coalesce((b - a) / nullif(greatest(a, b), 0), 0)) AS silhouette
FROM points
LEFT JOIN sides USING (user_id)
GROUP BY cluster_id
