SELECT content_id, content_index,
    list(tag ORDER BY tag) AS tags, list(tag_index ORDER BY tag) AS tag_indexes
FROM $numbered_tag_cells
GROUP BY ALL
