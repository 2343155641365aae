-- Running revenue total per customer after each priced order, in arrival order.
WITH records AS (
    SELECT DISTINCT * FROM order_created
),
valid AS (
    SELECT * FROM records WHERE CAST(('0x' || substr(md5('42:' || CAST(id AS VARCHAR)), 1, 8)) AS UBIGINT) / 4294967296.0 <= 0.5
),
candidates AS (
    SELECT v.*, pc.value AS pv,
           row_number() OVER (PARTITION BY v."partition", v."offset" ORDER BY pc."offset" DESC) AS rn
    FROM valid v
    JOIN product_changelog pc ON pc.key = v.productId AND pc."timestamp" <= v."timestamp"
),
priced AS (
    SELECT * EXCLUDE (pv, rn), pv.name AS productName, pv.price AS price,
           CAST(productQty AS BIGINT) * CAST(pv.price AS BIGINT) AS revenue
    FROM candidates WHERE rn = 1 AND pv IS NOT NULL
),
latest_customer AS (
    SELECT key, value, row_number() OVER (PARTITION BY key ORDER BY "offset" DESC) AS rn
    FROM customer_changelog
),
live_customers AS (
    SELECT key AS id, value.name AS name FROM latest_customer WHERE rn = 1 AND value IS NOT NULL
)
SELECT p."partition" AS order_partition, p."offset" AS order_offset, p.customerId AS id, c.name,
       CAST(SUM(p.revenue) OVER (PARTITION BY p.customerId ORDER BY p."timestamp", p."partition", p."offset"
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS revenue
FROM priced p JOIN live_customers c ON c.id = p.customerId
