-- Last record per key in each partition of the customers topic, tombstoned keys dropped.
WITH latest AS (
    SELECT *, row_number() OVER (PARTITION BY "partition", key ORDER BY "offset" DESC) AS rn
    FROM (SELECT DISTINCT * FROM customer_changelog)
)
SELECT "partition", "offset", "timestamp", key, value FROM latest WHERE rn = 1 AND value IS NOT NULL
