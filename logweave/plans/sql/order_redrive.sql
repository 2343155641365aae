-- Valid orders that never found their product, once product and customer exist.
WITH records AS (SELECT DISTINCT * FROM order_created),
priced AS (
  SELECT o.*, coalesce((SELECT max_by(struct_pack(v := p.value IS NOT NULL), p."offset").v
                        FROM product_changelog p WHERE p.key = o.productId AND p.timestamp <= o.timestamp), false) AS priced
  FROM records o
  WHERE CAST('0x' || substr(md5('42:' || o.id), 1, 8) AS BIGINT) / 4294967296.0 <= 0.5
),
dropped AS (
  SELECT id, customerId, productId, productQty, createdMs, min("partition") AS "partition"
  FROM priced GROUP BY ALL HAVING NOT bool_or(priced)
),
products AS (SELECT key FROM product_changelog GROUP BY key HAVING max_by(struct_pack(v := value IS NOT NULL), "offset").v),
customers AS (SELECT key FROM customer_changelog GROUP BY key HAVING max_by(struct_pack(v := value IS NOT NULL), "offset").v),
ends AS (SELECT "partition", max("offset") AS last FROM order_created GROUP BY "partition")
SELECT d."partition",
  e.last + row_number() OVER (PARTITION BY d."partition" ORDER BY createdMs, id, customerId, productId, productQty) AS "offset",
  (SELECT max(t) FROM (SELECT max(timestamp) AS t FROM order_created UNION ALL SELECT max(timestamp) FROM product_changelog
                       UNION ALL SELECT max(timestamp) FROM customer_changelog)) AS timestamp,
  id, customerId, productId, productQty, createdMs, false AS valid
FROM dropped d JOIN ends e ON d."partition" = e."partition"
WHERE productId IN (SELECT key FROM products) AND customerId IN (SELECT key FROM customers)
