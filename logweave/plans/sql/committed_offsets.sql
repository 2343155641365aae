-- Current position of every group in every partition it committed.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY "group", topic, "partition"
                                 ORDER BY committed_at DESC, "offset" DESC) AS rn
    FROM consumer_offsets
)
SELECT "group", topic, "partition", "offset", committed_at FROM ranked WHERE rn = 1
