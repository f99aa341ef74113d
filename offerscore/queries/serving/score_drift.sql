WITH fresh AS $run_scores, earlier AS $serving_store_parse
SELECT user_id, count(fresh.score + earlier.score) AS kept,
    count(*) FILTER (earlier.score IS NULL) AS added,
    count(*) FILTER (fresh.score IS NULL) AS dropped,
    avg(abs(fresh.score - earlier.score)) AS mean_abs_change,
    max(abs(fresh.score - earlier.score)) AS max_abs_change
FROM fresh
FULL JOIN earlier USING (user_id, page_id, campaign_id, offer_id)
GROUP BY user_id
HAVING count(fresh.score) > 0 AND count(earlier.score) > 0
