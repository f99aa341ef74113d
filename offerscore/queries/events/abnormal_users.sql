SELECT user_id, count(*) AS event_count,
    sum(click)::BIGINT AS clicks, sum(impression)::BIGINT AS impressions,
    count(*) / sum(count(*)) OVER () AS event_share,
    count(*) >= 20 * median(count(*)) OVER () AS is_heavy,
    sum(click) > sum(impression) AS is_overclicking
FROM $month_events
GROUP BY user_id
QUALIFY is_heavy OR is_overclicking
