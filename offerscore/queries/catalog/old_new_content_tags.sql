SELECT content_type, page_id, campaign_id, offer_id,
    unnest(if(len(offer_tags) > 0, offer_tags, [NULL])) AS tag, run.run_date AS exec_date
FROM (
    SELECT 'old' AS content_type, page_id, campaign_id, offer_id, offer_tags FROM $catalog_dedup
    UNION ALL
    SELECT 'new', page_id, campaign_id, offer_id, offer_tags
    FROM snapshots, run
    WHERE snapshot_date = run_date
), run
