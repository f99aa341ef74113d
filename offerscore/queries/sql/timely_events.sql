-- The complete events that arrived within a day, each once.
SELECT DISTINCT *
FROM $complete_events
WHERE received_at <= created_at + INTERVAL 24 HOUR
