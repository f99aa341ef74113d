-- Every user of the relation "counted" with their distance to every centroid.
WITH profiles AS $profiles_of_counted
SELECT user_id, cluster_id,
    sqrt(sum(pow(coalesce(ctr, 0) - coalesce(m.weight, 0), 2) ORDER BY tag)) AS distance,
    if(distance > 0, 1 / distance, 0) AS weight
FROM (SELECT DISTINCT user_id FROM profiles)
CROSS JOIN (SELECT DISTINCT cluster_id FROM cluster_model)
CROSS JOIN (SELECT DISTINCT tag FROM cluster_model)
LEFT JOIN profiles USING (user_id, tag)
LEFT JOIN cluster_model m USING (cluster_id, tag)
GROUP BY user_id, cluster_id
