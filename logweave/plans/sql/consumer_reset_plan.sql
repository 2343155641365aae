-- New position of every group for a restart at noon on 5 March 2026, and its cost.
WITH records AS (
    SELECT DISTINCT 'order.created' AS topic, "partition", "offset", "timestamp" FROM order_created
    UNION ALL
    SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM people_log
),
bounds AS (
    SELECT topic, "partition", MIN("offset") AS first_offset,
           COALESCE(MIN("offset") FILTER ("timestamp" >= TIMESTAMP '2026-03-05 12:00:00'), MAX("offset") + 1) AS target
    FROM records GROUP BY ALL
),
latest AS (
    SELECT "group", topic, "partition", arg_max("offset", (committed_at, "offset")) AS committed
    FROM consumer_offsets GROUP BY ALL
),
plan AS (
    SELECT g."group", topic, b."partition", COALESCE(l.committed, b.first_offset) AS committed, b.target
    FROM (SELECT DISTINCT "group", topic FROM consumer_offsets) g JOIN bounds b USING (topic)
    LEFT JOIN latest l USING ("group", topic, "partition")
)
SELECT "group", topic, "partition", committed, target,
       COUNT(r."offset") FILTER (r."offset" >= target AND r."offset" < committed) AS replayed,
       COUNT(r."offset") FILTER (r."offset" >= committed AND r."offset" < target) AS skipped
FROM plan LEFT JOIN records r USING (topic, "partition") GROUP BY ALL
