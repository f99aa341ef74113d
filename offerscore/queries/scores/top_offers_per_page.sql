SELECT user_id, page_id,
    row_number() OVER (
        PARTITION BY user_id, page_id ORDER BY round(score, 6) DESC, campaign_id, offer_id
    )::INT AS offer_rank,
    campaign_id, offer_id, score
FROM $run_scores
QUALIFY offer_rank <= 3
