SELECT page_id, campaign_id, offer_id, status, offer_tags, valid_from, valid_to, fetched_at
FROM $accepted_offers
QUALIFY row_number() OVER (
    PARTITION BY page_id, campaign_id, offer_id
    ORDER BY fetched_at DESC, response_id DESC, campaign_position DESC, offer_position DESC
) = 1
