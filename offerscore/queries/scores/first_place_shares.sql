SELECT page_id, campaign_id, offer_id, count(*) AS users,
    count(*) / sum(count(*)) OVER (PARTITION BY page_id) AS share
FROM $top_offers_per_page
WHERE offer_rank = 1
GROUP BY page_id, campaign_id, offer_id
