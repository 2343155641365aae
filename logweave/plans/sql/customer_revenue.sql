-- Revenue per customer: distinct valid orders priced with the product version in
-- effect at their arrival, summed per customer, named from the latest live version.
WITH records AS (
    SELECT DISTINCT * FROM order_created
),
valid AS (
    SELECT * FROM records
    WHERE CAST(('0x' || substr(md5('42:' || CAST(id AS VARCHAR)), 1, 8)) AS UBIGINT) / 4294967296.0 <= 0.5
),
candidates AS (
    SELECT v."partition", v."offset", v.customerId, v.productQty, pc.value,
           row_number() OVER (PARTITION BY v."partition", v."offset" ORDER BY pc."offset" DESC) AS rn
    FROM valid v
    JOIN product_changelog pc ON pc.key = v.productId AND pc."timestamp" <= v."timestamp"
),
priced AS (
    SELECT customerId, CAST(productQty AS BIGINT) * CAST(value.price AS BIGINT) AS revenue
    FROM candidates WHERE rn = 1 AND value IS NOT NULL
),
latest_customer AS (
    SELECT key, value,
           row_number() OVER (PARTITION BY key ORDER BY "offset" DESC) AS rn
    FROM customer_changelog
)
SELECT p.customerId AS id, c.value.name AS name, CAST(SUM(p.revenue) AS BIGINT) AS revenue
FROM priced p
JOIN latest_customer c ON c.key = p.customerId AND c.rn = 1 AND c.value IS NOT NULL
GROUP BY p.customerId, c.value.name
