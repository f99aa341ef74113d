SELECT tag_index, content_index, tag,
    row_number() OVER (PARTITION BY tag ORDER BY content_index) - 1 AS list_position
FROM $numbered_tag_cells
