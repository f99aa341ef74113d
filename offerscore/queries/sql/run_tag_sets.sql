-- The tagged past and live contents; one that is both has the tags of both.
SELECT page_id || '_' || campaign_id || '_' || offer_id AS content_id,
    list(DISTINCT translate(lower(tag), 'áéíóú ', 'aeiou_')) AS tags,
    bool_or(content_type = 'old') AS is_old, bool_or(content_type = 'new') AS is_new
FROM $old_new_content_tags
WHERE tag IS NOT NULL
GROUP BY 1
