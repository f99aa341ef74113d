WITH live AS (
    SELECT DISTINCT page_id, campaign_id, offer_id,
        page_id || '_' || campaign_id || '_' || offer_id AS new_content
    FROM snapshots, run
    WHERE snapshot_date = run_date
),
sims AS (SELECT new_content, max(sim) AS sim FROM $content_similarity GROUP BY ALL),
scores AS (SELECT new_content, max(score) AS score FROM $run_scores GROUP BY ALL)
SELECT page_id, campaign_id, offer_id,
    CASE
        WHEN new_content NOT IN (SELECT content_id FROM $run_tag_sets WHERE is_new) THEN 'untagged'
        WHEN sim > 0 THEN 'similar_unclicked'
        ELSE 'nothing_similar'
    END AS reason
FROM live
LEFT JOIN sims USING (new_content)
LEFT JOIN scores USING (new_content)
WHERE coalesce(score, 0) = 0
