WITH sets AS $run_tag_sets
SELECT a.content_id AS content_a, b.content_id AS content_b,
    len(list_intersect(a.tags, b.tags)) AS shared_tags,
    shared_tags / sqrt(len(a.tags) * len(b.tags)) AS sim
FROM sets a, sets b
WHERE a.content_id < b.content_id AND shared_tags > 0
