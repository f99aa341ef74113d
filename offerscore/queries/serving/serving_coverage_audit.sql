WITH active AS (
    SELECT user_id::VARCHAR AS store_key, max(created_at) AS last_event_at
    FROM $month_events
    GROUP BY 1
)
SELECT store_key, last_event_at IS NOT NULL AS is_active,
    CASE
        WHEN store_value IS NULL THEN 'missing'
        WHEN expires_at IS NULL THEN 'no_expiry'
        WHEN expires_at <= (SELECT run_date + INTERVAL 6 HOUR FROM run) THEN 'lapsed'
        ELSE 'live'
    END AS entry_state,
    last_event_at
FROM active
FULL JOIN $utc_store USING (store_key)
