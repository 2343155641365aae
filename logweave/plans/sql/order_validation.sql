-- Every distinct order record with its validity flag recomputed by the seeded draw.
SELECT DISTINCT "partition", "offset", "timestamp", id, customerId, productId, productQty, createdMs,
       (CAST(('0x' || substr(md5('42:' || CAST(id AS VARCHAR)), 1, 8)) AS UBIGINT) / 4294967296.0 <= 0.5) AS valid
FROM order_created
