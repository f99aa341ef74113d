-- The event log with its times as plain UTC.
SELECT * REPLACE (
    make_timestamp(epoch_us(created_at)) AS created_at,
    make_timestamp(epoch_us(received_at)) AS received_at
)
FROM ad_events
