-- Order records within the topic's retention, measured from the log's latest timestamp.
SELECT DISTINCT * FROM order_created
WHERE "timestamp" >= (SELECT MAX("timestamp") FROM order_created)
                     - to_microseconds((SELECT retention_ms FROM topic_config WHERE topic = 'order.created') * 1000)
