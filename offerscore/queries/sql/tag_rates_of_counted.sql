-- Every user of the relation "counted" with every raw tag of the past contents.
SELECT user_id, tag, sum(clicks)::BIGINT AS clicks, sum(impressions)::BIGINT AS impressions,
    sum(clicks) / nullif(sum(impressions), 0) AS ctr
FROM (
    SELECT *, unnest(if(len(offer_tags) > 0, offer_tags, [NULL])) AS tag FROM $facts_of_counted
)
GROUP BY user_id, tag
