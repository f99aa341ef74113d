WITH sets AS $run_tag_sets
SELECT n.content_id AS new_content, o.content_id AS old_content,
    len(list_intersect(n.tags, o.tags)) / sqrt(len(n.tags) * len(o.tags)) AS sim
FROM sets n, sets o
WHERE n.is_new AND o.is_old
