-- The cosine of each feed content and each past content that share a tag.
SELECT f.content_id, p.content_id AS old_content, count(*) / sqrt(f.size * p.size) AS sim
FROM $feed_tag_cells f
JOIN $past_tag_cells p USING (tag)
GROUP BY f.content_id, p.content_id, f.size, p.size
