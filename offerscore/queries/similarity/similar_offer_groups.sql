WITH RECURSIVE pairs AS MATERIALIZED $similar_offer_pairs,
links (a, b) AS (
    SELECT content_a, content_b FROM pairs UNION SELECT content_b, content_a FROM pairs
),
reached (content_id, other) AS (
    SELECT content_id, content_id FROM $feed_tag_cells
    UNION
    SELECT content_id, b FROM reached JOIN links ON other = a
)
SELECT content_id, min(other) AS group_id, count(*) AS group_size
FROM reached
GROUP BY content_id
