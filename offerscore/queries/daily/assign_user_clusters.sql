SELECT user_id, cluster_id, distance
FROM $user_cluster_weights
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY distance, cluster_id) = 1
