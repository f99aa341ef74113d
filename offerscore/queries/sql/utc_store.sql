-- The serving store with its expiry as plain UTC.
SELECT store_key, store_value, make_timestamp(epoch_us(expires_at)) AS expires_at
FROM serving_store
