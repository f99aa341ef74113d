SELECT exec_date, user_id, tag, ctr
FROM (
    (WITH run AS (SELECT DATE '2024-01-14' AS run_date) SELECT * FROM $user_tag_ctr)
    UNION ALL (WITH run AS (SELECT DATE '2024-01-15' AS run_date) SELECT * FROM $user_tag_ctr)
    UNION ALL (WITH run AS (SELECT DATE '2024-01-16' AS run_date) SELECT * FROM $user_tag_ctr)
    UNION ALL (WITH run AS (SELECT DATE '2024-01-17' AS run_date) SELECT * FROM $user_tag_ctr)
    UNION ALL (WITH run AS (SELECT DATE '2024-01-18' AS run_date) SELECT * FROM $user_tag_ctr)
    UNION ALL (WITH run AS (SELECT DATE '2024-01-19' AS run_date) SELECT * FROM $user_tag_ctr)
    UNION ALL (WITH run AS (SELECT DATE '2024-01-20' AS run_date) SELECT * FROM $user_tag_ctr)
)
WHERE tag IS NOT NULL AND ctr IS NOT NULL
