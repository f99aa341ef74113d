-- Each past content with each standard tag of its earliest version, and the size of its set.
SELECT *, count(*) OVER (PARTITION BY content_id) AS size
FROM (
    SELECT DISTINCT page_id || '_' || campaign_id || '_' || offer_id AS content_id,
        translate(lower(unnest(offer_tags)), 'áéíóú ', 'aeiou_') AS tag
    FROM $catalog_dedup
)
WHERE tag IS NOT NULL
