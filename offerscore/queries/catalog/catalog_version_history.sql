WITH daily AS (
    SELECT page_id, campaign_id, offer_id, snapshot_date,
        dense_rank() OVER (ORDER BY snapshot_date) AS day_number,
        list_sort(list_distinct(list_transform(
            flatten(list(coalesce(offer_tags, []))),
            lambda tag: translate(lower(tag), 'áéíóú ', 'aeiou_')
        ))) AS tags
    FROM $catalog_backfill
    GROUP BY page_id, campaign_id, offer_id, snapshot_date
), islands AS (
    SELECT *, day_number - row_number() OVER (
        PARTITION BY page_id, campaign_id, offer_id, tags ORDER BY day_number
    ) AS island
    FROM daily
)
SELECT page_id, campaign_id, offer_id,
    row_number() OVER (
        PARTITION BY page_id, campaign_id, offer_id ORDER BY min(snapshot_date)
    )::INT AS version_number,
    min(snapshot_date) AS first_date, max(snapshot_date) AS last_date, tags,
    max(snapshot_date) = (SELECT max(snapshot_date) FROM daily) AS is_current
FROM islands
GROUP BY page_id, campaign_id, offer_id, tags, island
