WITH snapshots AS $catalog_backfill,
earlier AS (WITH run AS (SELECT DATE '2024-01-21' AS run_date) SELECT * FROM $content_similarity),
later AS (WITH run AS (SELECT DATE '2024-01-22' AS run_date) SELECT * FROM $content_similarity)
SELECT new_content, old_content,
    CASE
        WHEN earlier.sim IS NULL THEN 'insert' WHEN later.sim IS NULL THEN 'delete' ELSE 'update'
    END AS action,
    later.sim
FROM earlier
FULL JOIN later USING (new_content, old_content)
WHERE coalesce(abs(earlier.sim - later.sim) > 1e-9, true)
