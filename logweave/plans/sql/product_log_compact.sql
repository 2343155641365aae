-- Last record per key in each partition of the products topic, tombstones kept.
WITH latest AS (
    SELECT *, row_number() OVER (PARTITION BY "partition", key ORDER BY "offset" DESC) AS rn
    FROM (SELECT DISTINCT * FROM product_changelog)
)
SELECT "partition", "offset", "timestamp", key, value FROM latest WHERE rn = 1
