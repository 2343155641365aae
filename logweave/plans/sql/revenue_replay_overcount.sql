-- Revenue with each order counted once, and as often as the revenue service read it.
WITH starts AS (SELECT "partition", min("offset") AS first FROM order_created GROUP BY "partition"),
commits AS (
  SELECT DISTINCT "partition", "offset", committed_at FROM consumer_offsets
  WHERE "group" = 'revenue-service' AND topic = 'order.created'
),
spans AS (
  SELECT c."partition", c."offset" AS until,
    coalesce(lag(c."offset") OVER (PARTITION BY c."partition" ORDER BY committed_at, c."offset"), s.first) AS since
  FROM commits c JOIN starts s ON c."partition" = s."partition"
),
priced AS (
  SELECT o."partition", o."offset", o.customerId, CAST(o.productQty AS BIGINT) * v.value.price AS revenue
  FROM (SELECT DISTINCT * FROM order_created) o
  JOIN product_changelog v ON v.key = o.productId AND v."offset" =
    (SELECT max(p."offset") FROM product_changelog p WHERE p.key = o.productId AND p.timestamp <= o.timestamp)
  WHERE CAST('0x' || substr(md5('42:' || o.id), 1, 8) AS BIGINT) / 4294967296.0 <= 0.5 AND v.value IS NOT NULL
  GROUP BY ALL
),
reads AS (
  SELECT p.*, (SELECT count(*) FROM spans s WHERE s."partition" = p."partition" AND p."offset" >= since AND p."offset" < until) AS reads
  FROM priced p
)
SELECT customerId, count(*) AS orders, count(*) FILTER (reads > 1) AS replayed_orders, CAST(sum(revenue) AS BIGINT) AS revenue,
  CAST(sum(revenue * reads) AS BIGINT) AS counted_revenue, CAST(sum(revenue * (reads - 1)) AS BIGINT) AS overcount
FROM reads WHERE reads > 0 GROUP BY customerId
