SELECT user_id::VARCHAR AS user_id, page_id::VARCHAR AS page_id,
    campaign_id::VARCHAR AS campaign_id, offer_id::VARCHAR AS offer_id, score
FROM $run_scores
