-- The ones of the content-by-tag matrix, with both sides numbered in code point order.
SELECT content_id, tag,
    dense_rank() OVER (ORDER BY content_id) - 1 AS content_index,
    dense_rank() OVER (ORDER BY tag) - 1 AS tag_index
FROM $feed_tag_cells
