-- Each feed content with each of its standard tags, and the size of its set.
SELECT *, count(*) OVER (PARTITION BY content_id) AS size
FROM (
    SELECT DISTINCT page_id || '_' || campaign_id || '_' || offer_id AS content_id,
        translate(lower(unnest(offer_tags)), 'áéíóú ', 'aeiou_') AS tag
    FROM $feed_offers
)
WHERE content_id IS NOT NULL AND tag IS NOT NULL
