WITH cells AS $feed_tag_cells
SELECT a.content_id AS content_a, b.content_id AS content_b, count(*) AS shared_tags,
    count(*) / sqrt(a.size * b.size) AS sim
FROM cells a
JOIN cells b ON a.tag = b.tag AND a.content_id < b.content_id
GROUP BY a.content_id, b.content_id, a.size, b.size
HAVING 25 * count(*) * count(*) >= 16 * a.size * b.size
