-- Order records not yet processed by group revenue-service, from its committed offsets.
WITH commits AS (
    SELECT "partition", "offset",
           row_number() OVER (PARTITION BY "partition" ORDER BY committed_at DESC, "offset" DESC) AS rn
    FROM consumer_offsets WHERE "group" = 'revenue-service' AND topic = 'order.created'
),
bounds AS (SELECT "partition", MIN("offset") AS first_offset FROM order_created GROUP BY "partition"),
starts AS (
    SELECT b."partition", COALESCE(c."offset", b.first_offset) AS start_offset
    FROM bounds b LEFT JOIN commits c ON c."partition" = b."partition" AND c.rn = 1
)
SELECT DISTINCT o.* FROM order_created o JOIN starts s ON s."partition" = o."partition"
WHERE o."offset" >= s.start_offset
