-- Each response with its verdict and, if it is a JSON array, its elements.
SELECT response_id, make_timestamp(epoch_us(fetched_at)) AS fetched_at,
    CASE
        WHEN payload IS NULL THEN 'missing'
        WHEN NOT json_valid(payload) THEN 'malformed'
        WHEN json_type(payload) <> 'ARRAY' THEN 'not_array'
        ELSE 'ok'
    END AS verdict,
    json_extract(if(verdict = 'ok', payload, NULL), '$$[*]') AS campaigns
FROM campaign_feed
