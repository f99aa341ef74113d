-- The listed offers that have all ids and both dates.
SELECT *
FROM $feed_offers
WHERE page_id IS NOT NULL AND campaign_id IS NOT NULL AND offer_id IS NOT NULL
    AND valid_from IS NOT NULL AND valid_to IS NOT NULL
