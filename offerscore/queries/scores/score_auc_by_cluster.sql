-- The Mann-Whitney statistic, from the mean ranks of the positives.
SELECT cluster_id, count(*) FILTER (clicks > 0) AS positives,
    count(*) FILTER (clicks = 0) AS negatives,
    (avg(mean_rank) FILTER (clicks > 0) - (positives + 1) / 2) / nullif(negatives, 0) AS auc
FROM (
    SELECT *, rank() OVER (PARTITION BY cluster_id ORDER BY score)
        + (count(*) OVER (PARTITION BY cluster_id, score) - 1) / 2 AS mean_rank
    FROM $scored_outcomes
    JOIN $assign_user_clusters USING (user_id)
    WHERE impressions > 0
)
GROUP BY cluster_id
