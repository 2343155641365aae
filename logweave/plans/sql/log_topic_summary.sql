-- Per topic and partition: records, redeliveries, offsets, tombstones, keyless records, time range.
WITH rows_ AS (
    SELECT 'order.created' AS topic, "partition", "offset", "timestamp", false AS tomb, false AS keyless FROM order_created
    UNION ALL
    SELECT 'products', "partition", "offset", "timestamp", value IS NULL, key IS NULL FROM product_changelog
    UNION ALL
    SELECT 'customers', "partition", "offset", "timestamp", value IS NULL, key IS NULL FROM customer_changelog
    UNION ALL
    SELECT topic, "partition", "offset", "timestamp", value IS NULL, key IS NULL FROM people_log
),
pos AS (
    SELECT topic, "partition", "offset", COUNT(*) AS copies, ANY_VALUE("timestamp") AS ts,
           BOOL_OR(tomb) AS tomb, BOOL_OR(keyless) AS keyless
    FROM rows_ GROUP BY topic, "partition", "offset"
)
SELECT topic, "partition", COUNT(*) AS records, CAST(SUM(copies) - COUNT(*) AS BIGINT) AS redelivered,
       MIN("offset") AS first_offset, MAX("offset") AS last_offset,
       COUNT(*) FILTER (WHERE tomb) AS tombstones, COUNT(*) FILTER (WHERE keyless) AS keyless,
       MIN(ts) AS first_ts, MAX(ts) AS last_ts
FROM pos GROUP BY topic, "partition"
