-- One row per order identity: its earliest copy and the number of positions carrying it.
WITH r AS (SELECT DISTINCT * FROM order_created),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id, customerId, productId, productQty, createdMs
                                 ORDER BY "timestamp", "partition", "offset") AS rn,
              COUNT(*) OVER (PARTITION BY id, customerId, productId, productQty, createdMs) AS copies
    FROM r
)
SELECT "partition", "offset", "timestamp", id, customerId, productId, productQty, createdMs, valid, copies
FROM ranked WHERE rn = 1
