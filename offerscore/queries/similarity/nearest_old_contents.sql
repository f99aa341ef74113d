SELECT content_id,
    row_number() OVER (
        PARTITION BY content_id ORDER BY round(sim, 9) DESC, old_content
    )::INT AS match_rank,
    old_content, sim
FROM $feed_past_similarity
WHERE content_id <> old_content
QUALIFY match_rank <= 5
