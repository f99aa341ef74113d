WITH c AS (
    SELECT response_id, count(*) FILTER (
        page_id IS NULL OR campaign_id IS NULL OR valid_from IS NULL OR valid_to IS NULL
    ) AS bad
    FROM $feed_campaigns
    GROUP BY ALL
), o AS (
    SELECT response_id, count(*) AS listed, count(*) FILTER (offer_id IS NULL) AS bad,
        count(*) FILTER (list_count(offer_tags) = 0) AS untagged
    FROM $feed_offers
    GROUP BY ALL
)
SELECT response_id, verdict, len(r.campaigns) AS campaigns,
    if(verdict = 'ok', coalesce(c.bad, 0), NULL) AS bad_campaigns,
    if(verdict = 'ok', coalesce(o.listed, 0), NULL) AS offers,
    if(verdict = 'ok', coalesce(o.bad, 0), NULL) AS bad_offers,
    if(verdict = 'ok', coalesce(o.untagged, 0), NULL) AS untagged_offers
FROM $feed_responses r
LEFT JOIN c USING (response_id)
LEFT JOIN o USING (response_id)
