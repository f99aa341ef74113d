-- The prefix makes a null element sort before every tag.
SELECT page_id, campaign_id, offer_id,
    first(
        offer_tags
        ORDER BY snapshot_date,
            list_transform(offer_tags, lambda tag: coalesce('+' || tag, '')) NULLS FIRST
    ) AS offer_tags,
    min(snapshot_date) AS first_date, max(snapshot_date) AS last_date,
    count(DISTINCT snapshot_date) AS days_listed
FROM snapshots, run
WHERE snapshot_date BETWEEN run_date - 31 AND run_date - 1
GROUP BY page_id, campaign_id, offer_id
