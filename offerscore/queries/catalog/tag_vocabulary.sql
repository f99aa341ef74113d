SELECT *, count(*) OVER (PARTITION BY standard_tag) AS spellings
FROM (
    SELECT tag, translate(lower(tag), 'áéíóú ', 'aeiou_') AS standard_tag, count(*) AS uses
    FROM (
        SELECT unnest(offer_tags) AS tag FROM offer_snapshots
        UNION ALL
        SELECT unnest(offer_tags) FROM $feed_offers
    )
    WHERE tag IS NOT NULL
    GROUP BY tag
)
