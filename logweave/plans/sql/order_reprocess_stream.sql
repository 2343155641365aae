-- What the revenue service has read since a moment, by its latest position.
WITH starts AS (
  SELECT "partition", min("offset") AS first FROM order_created
  WHERE timestamp >= TIMESTAMPTZ '2026-03-05 12:00:00+00' GROUP BY "partition"
),
ends AS (
  SELECT "partition", max(struct_pack(committed_at := committed_at, o := "offset")).o AS until FROM consumer_offsets
  WHERE "group" = 'revenue-service' AND topic = 'order.created' GROUP BY "partition"
)
SELECT DISTINCT o.* FROM order_created o
JOIN starts s ON o."partition" = s."partition" JOIN ends e ON o."partition" = e."partition"
WHERE o."offset" >= s.first AND o."offset" < e.until
