SELECT page_id, campaign_id, offer_id,
    row_number() OVER (
        PARTITION BY page_id, campaign_id, offer_id ORDER BY round(score, 6) DESC, user_id
    )::INT AS user_rank,
    user_id, score
FROM $run_scores
ANTI JOIN (SELECT * FROM $month_events WHERE impression = 1) USING (user_id, campaign_id, offer_id)
QUALIFY user_rank <= 100
