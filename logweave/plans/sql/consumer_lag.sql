-- Lag of every group in every partition of every topic it has committed.
WITH bounds AS (
    SELECT 'order.created' AS topic, "partition", MIN("offset") AS first_offset, MAX("offset") + 1 AS end_offset
    FROM order_created GROUP BY "partition"
    UNION ALL
    SELECT topic, "partition", MIN("offset"), MAX("offset") + 1 FROM people_log GROUP BY topic, "partition"
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY "group", topic, "partition"
                                 ORDER BY committed_at DESC, "offset" DESC) AS rn
    FROM consumer_offsets
),
groups AS (SELECT DISTINCT "group", topic FROM consumer_offsets)
SELECT g."group", g.topic, b."partition", COALESCE(r."offset", b.first_offset) AS committed,
       b.end_offset, b.end_offset - COALESCE(r."offset", b.first_offset) AS lag
FROM groups g JOIN bounds b ON b.topic = g.topic
LEFT JOIN ranked r ON r."group" = g."group" AND r.topic = g.topic AND r."partition" = b."partition" AND r.rn = 1
