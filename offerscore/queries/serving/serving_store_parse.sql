WITH grammar AS (
    SELECT '(?:0|[1-9][0-9]*)' AS id,
        '\{' || id || ': [0-9]+\.[0-9]+(?:E-?[0-9]+)?\}' AS offer,
        id || ': \[ ' || offer || '(?:,' || offer || ')* \]' AS campaign,
        id || ': \{ ' || campaign || '(?:,' || campaign || ')* \}' AS page,
        '\[\{ ' || page || '(?:,' || page || ')* \} \]' AS whole
), pages AS (
    SELECT store_key, unnest(string_split(store_value[4:], ' },')) AS part
    FROM serving_store, grammar
    WHERE regexp_full_match(store_key, id) AND regexp_full_match(store_value, whole)
), campaigns AS (
    SELECT store_key, split_part(part, ': { ', 1) AS page,
        unnest(string_split(split_part(part, ': { ', 2), ' ],')) AS part
    FROM pages
), offers AS (
    SELECT store_key, page, split_part(part, ': [ ', 1) AS campaign,
        unnest(regexp_extract_all(part, '\{([^}]*)\}', 1)) AS part
    FROM campaigns
), typed AS (
    SELECT try_cast(store_key AS BIGINT) AS user_id, try_cast(page AS BIGINT) AS page_id,
        try_cast(campaign AS BIGINT) AS campaign_id,
        try_cast(split_part(part, ': ', 1) AS BIGINT) AS offer_id,
        split_part(part, ': ', 2)::DOUBLE AS score
    FROM offers
    QUALIFY bool_and(xor(xor(user_id, page_id), xor(campaign_id, offer_id)) IS NOT NULL)
        OVER (PARTITION BY store_key)
)
SELECT user_id, page_id, campaign_id, offer_id, max(score) AS score
FROM typed
GROUP BY ALL
