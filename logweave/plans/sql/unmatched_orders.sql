-- Valid orders the revenue job drops, with the reason.
WITH records AS (SELECT DISTINCT * FROM order_created),
valid AS (SELECT * FROM records WHERE CAST(('0x' || substr(md5('42:' || CAST(id AS VARCHAR)), 1, 8)) AS UBIGINT) / 4294967296.0 <= 0.5),
candidates AS (
    SELECT v."partition", v."offset", pc.value AS pv,
           row_number() OVER (PARTITION BY v."partition", v."offset" ORDER BY pc."offset" DESC) AS rn
    FROM valid v
    JOIN product_changelog pc ON pc.key = v.productId AND pc."timestamp" <= v."timestamp"
),
priced AS (SELECT "partition", "offset" FROM candidates WHERE rn = 1 AND pv IS NOT NULL),
latest_customer AS (
    SELECT key, value, row_number() OVER (PARTITION BY key ORDER BY "offset" DESC) AS rn
    FROM customer_changelog
),
live_customers AS (
    SELECT key AS id, value.name AS name FROM latest_customer WHERE rn = 1 AND value IS NOT NULL
)
SELECT v."partition", v."offset", v.id, v.customerId, v.productId,
       CASE WHEN p."offset" IS NULL THEN 'unknown_product' ELSE 'unknown_customer' END AS reason
FROM valid v
LEFT JOIN priced p ON p."partition" = v."partition" AND p."offset" = v."offset"
LEFT JOIN live_customers c ON c.id = v.customerId
WHERE p."offset" IS NULL OR c.id IS NULL
