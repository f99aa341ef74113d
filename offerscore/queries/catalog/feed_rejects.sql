SELECT fetched_at::DATE AS fetched_date, response_id,
    (campaign_position - 1)::INT AS campaign_position, (offer_position - 1)::INT AS offer_position,
    part, reason
FROM (
    SELECT *, 'payload' AS part, verdict AS reason FROM $feed_responses WHERE verdict <> 'ok'
    UNION ALL BY NAME
    SELECT *, 'campaign' AS part, 'no ' || concat_ws(', ',
        if(page_id IS NULL, 'page_id', NULL), if(campaign_id IS NULL, 'campaign_id', NULL),
        if(valid_from IS NULL, 'valid_from', NULL), if(valid_to IS NULL, 'valid_to', NULL)
    ) AS reason
    FROM $feed_campaigns
    WHERE reason <> 'no '
    UNION ALL BY NAME
    SELECT *, 'offer' AS part, 'no offer_id' AS reason FROM $feed_offers WHERE offer_id IS NULL
)
