-- Order ids carried by two or more different payloads.
SELECT id, COUNT(*) AS records,
       COUNT(DISTINCT (customerId, productId, productQty, createdMs)) AS payloads,
       MIN(createdMs) AS first_created_ms, MAX(createdMs) AS last_created_ms
FROM (SELECT DISTINCT * FROM order_created) GROUP BY id
HAVING COUNT(DISTINCT (customerId, productId, productQty, createdMs)) >= 2
