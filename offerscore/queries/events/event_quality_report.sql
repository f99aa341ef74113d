SELECT received_at::DATE AS received_date, count(*) AS row_count,
    count(*) - count(DISTINCT event_id) AS repeats,
    count(*) FILTER (
        user_id IS NULL OR campaign_id IS NULL OR offer_id IS NULL OR created_at IS NULL
    ) AS incomplete,
    count(*) FILTER (coalesce(event_type, '') = '') AS untyped,
    count(*) FILTER (
        event_type NOT IN ('click', 'impression')
        AND lower(trim(event_type, ' ')) IN ('click', 'impression')
    ) AS misspelt,
    count(*) FILTER (received_at > created_at + INTERVAL 24 HOUR) AS late,
    count(*) FILTER (created_at > received_at) AS ahead
FROM $utc_events
GROUP BY 1
