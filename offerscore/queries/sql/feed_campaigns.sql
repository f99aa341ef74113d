-- Each listed campaign; a field of the wrong JSON type is null.
SELECT response_id, fetched_at, campaign_position,
    if(json_type(c, 'pageId') LIKE '%BIGINT', try_cast(c ->> 'pageId' AS BIGINT), NULL) AS page_id,
    if(json_type(c, 'id') LIKE '%BIGINT', try_cast(c ->> 'id' AS BIGINT), NULL) AS campaign_id,
    if(json_type(c, 'status') = 'VARCHAR', c ->> 'status', NULL) AS status,
    if(json_type(c, 'from') = 'VARCHAR', c ->> 'from', NULL) AS valid_from,
    if(json_type(c, 'to') = 'VARCHAR', c ->> 'to', NULL) AS valid_to,
    json_extract(c, '$$.offers[*]') AS offers
FROM (
    SELECT *, unnest(campaigns) AS c, generate_subscripts(campaigns, 1) AS campaign_position
    FROM $feed_responses
)
