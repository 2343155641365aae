-- Records every group consumed per topic and hour, beside the records that arrived.
WITH records AS (
    SELECT DISTINCT 'order.created' AS topic, "partition", "offset", "timestamp" FROM order_created
    UNION ALL
    SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM people_log
),
appended AS (SELECT topic, date_trunc('hour', "timestamp") AS hour_start, COUNT(*) AS n FROM records GROUP BY ALL),
commits AS (SELECT DISTINCT "group", topic, "partition", committed_at, "offset" FROM consumer_offsets),
advances AS (
    SELECT "group", topic, date_trunc('hour', committed_at) AS hour_start,
           "offset" - lag("offset") OVER (PARTITION BY "group", topic, "partition" ORDER BY committed_at, "offset") AS advance
    FROM commits
),
reads AS (
    SELECT "group", topic, hour_start,
           COALESCE(SUM(advance) FILTER (advance > 0), 0) AS consumed,
           COUNT(*) FILTER (advance < 0) AS resets,
           COALESCE(-SUM(advance) FILTER (advance < 0), 0) AS replayed
    FROM advances GROUP BY ALL
),
arrivals AS (SELECT g."group", a.* FROM (SELECT DISTINCT "group", topic FROM commits) g JOIN appended a USING (topic))
SELECT "group", topic, hour_start, COALESCE(consumed, 0)::BIGINT AS consumed, COALESCE(resets, 0) AS resets,
       COALESCE(replayed, 0)::BIGINT AS replayed, COALESCE(n, 0) AS appended
FROM reads FULL JOIN arrivals USING ("group", topic, hour_start)
