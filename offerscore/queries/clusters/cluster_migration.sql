WITH earlier AS (
    WITH run AS (SELECT DATE '2024-01-13' AS run_date) SELECT * FROM $assign_user_clusters
)
SELECT earlier.cluster_id AS from_cluster, later.cluster_id AS to_cluster, count(*) AS users
FROM earlier
FULL JOIN $assign_user_clusters later USING (user_id)
GROUP BY 1, 2
