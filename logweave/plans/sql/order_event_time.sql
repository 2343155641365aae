-- Creation time as a timestamp and append time as epoch milliseconds.
SELECT DISTINCT "partition", "offset", make_timestamp(createdMs * 1000) AS created_at,
       CAST(floor(epoch_us("timestamp") / 1000) AS BIGINT) AS appended_ms
FROM order_created
