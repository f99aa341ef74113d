-- One serving entry, without its expiry, for each user of the relation "scores".
WITH campaigns AS (
    SELECT user_id, page_id, campaign_id,
        string_agg(printf('{%s: %.6f}', offer_id, score), ',' ORDER BY offer_id) AS members
    FROM (SELECT COLUMNS('.*_id')::VARCHAR, score FROM scores)
    GROUP BY ALL
), pages AS (
    SELECT user_id, page_id,
        string_agg(printf('%s: [ %s ]', campaign_id, members), ',' ORDER BY campaign_id) AS members
    FROM campaigns
    GROUP BY ALL
)
SELECT user_id AS store_key,
    '[{ ' || string_agg(printf('%s: { %s }', page_id, members), ',' ORDER BY page_id) || ' } ]'
        AS store_value
FROM pages
GROUP BY user_id
