-- Each listed offer, sound or not, with its tag names last to first.
SELECT * EXCLUDE (o),
    if(json_type(o, 'id') LIKE '%BIGINT', try_cast(o ->> 'id' AS BIGINT), NULL) AS offer_id,
    list_reverse(list_transform(
        coalesce(json_extract(o, '$$.tags[*]'), []),
        lambda tag: if(json_type(tag, 'name') = 'VARCHAR', tag ->> 'name', NULL)
    )) AS offer_tags
FROM (
    SELECT * EXCLUDE (offers), unnest(offers) AS o, generate_subscripts(offers, 1) AS offer_position
    FROM $feed_campaigns
)
