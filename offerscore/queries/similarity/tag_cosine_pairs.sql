WITH cells AS (SELECT *, count(*) OVER (PARTITION BY tag) AS uses FROM $feed_tag_cells)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS shared_contents,
    count(*) / sqrt(a.uses * b.uses) AS sim
FROM cells a
JOIN cells b ON a.content_id = b.content_id AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.uses, b.uses
