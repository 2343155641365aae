-- Every commit that moved a group's position backwards.
WITH d AS (SELECT DISTINCT "group", topic, "partition", committed_at, "offset" FROM consumer_offsets),
p AS (
    SELECT *, lag("offset") OVER (PARTITION BY "group", topic, "partition" ORDER BY committed_at, "offset") AS prev
    FROM d
)
SELECT "group", topic, "partition", committed_at, prev AS from_offset, "offset" AS to_offset,
       prev - "offset" AS replayed
FROM p WHERE "offset" < prev
