-- Records appended more than a minute after their creation.
WITH r AS (SELECT DISTINCT * FROM order_created)
SELECT "partition", "offset", id, createdMs, "timestamp",
       CAST(floor(epoch_us("timestamp") / 1000) AS BIGINT) - createdMs AS lateness_ms
FROM r WHERE CAST(floor(epoch_us("timestamp") / 1000) AS BIGINT) - createdMs > 60000
