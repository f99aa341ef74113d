WITH cells AS (SELECT *, avg(ctr) OVER (PARTITION BY tag) AS overall FROM $user_tag_matrix)
SELECT cluster_id, tag, count(*) AS members, count(*) FILTER (ctr > 0) AS engaged_users,
    avg(ctr) AS mean_ctr, avg(ctr) / nullif(max(overall), 0) AS lift
FROM cells
JOIN $assign_user_clusters USING (user_id)
GROUP BY cluster_id, tag
