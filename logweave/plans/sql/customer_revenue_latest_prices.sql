-- Revenue per customer with every valid order priced at the product's current price.
WITH records AS (SELECT DISTINCT * FROM order_created),
valid AS (SELECT * FROM records WHERE CAST(('0x' || substr(md5('42:' || CAST(id AS VARCHAR)), 1, 8)) AS UBIGINT) / 4294967296.0 <= 0.5),
latest_product AS (
    SELECT key, value, row_number() OVER (PARTITION BY key ORDER BY "offset" DESC) AS rn
    FROM product_changelog
),
latest_customer AS (
    SELECT key, value, row_number() OVER (PARTITION BY key ORDER BY "offset" DESC) AS rn
    FROM customer_changelog
),
live_customers AS (
    SELECT key AS id, value.name AS name FROM latest_customer WHERE rn = 1 AND value IS NOT NULL
)
SELECT v.customerId AS id, c.name,
       CAST(SUM(CAST(v.productQty AS BIGINT) * CAST(p.value.price AS BIGINT)) AS BIGINT) AS revenue
FROM valid v
JOIN latest_product p ON p.key = v.productId AND p.rn = 1 AND p.value IS NOT NULL
JOIN live_customers c ON c.id = v.customerId
GROUP BY v.customerId, c.name
