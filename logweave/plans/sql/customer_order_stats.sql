-- Per customer: records, valid records, units, distinct products, first and last creation time.
SELECT customerId, COUNT(*) AS orders,
       COUNT(*) FILTER (WHERE CAST(('0x' || substr(md5('42:' || CAST(id AS VARCHAR)), 1, 8)) AS UBIGINT) / 4294967296.0 <= 0.5) AS valid_orders,
       CAST(SUM(productQty) AS BIGINT) AS quantity,
       COUNT(DISTINCT productId) AS distinct_products,
       MIN(createdMs) AS first_created_ms, MAX(createdMs) AS last_created_ms
FROM (SELECT DISTINCT * FROM order_created) GROUP BY customerId
