-- Per customer: revenue at order-time prices, at current prices, and the difference.
WITH records AS (SELECT DISTINCT * FROM order_created),
valid AS (SELECT * FROM records WHERE CAST(('0x' || substr(md5('42:' || CAST(id AS VARCHAR)), 1, 8)) AS UBIGINT) / 4294967296.0 <= 0.5),
candidates AS (
    SELECT v."partition", v."offset", pc.value AS pv,
           row_number() OVER (PARTITION BY v."partition", v."offset" ORDER BY pc."offset" DESC) AS rn
    FROM valid v
    JOIN product_changelog pc ON pc.key = v.productId AND pc."timestamp" <= v."timestamp"
),
at_time AS (SELECT "partition", "offset", pv.price AS price FROM candidates WHERE rn = 1 AND pv IS NOT NULL),
latest_product AS (
    SELECT key, value, row_number() OVER (PARTITION BY key ORDER BY "offset" DESC) AS rn
    FROM product_changelog
),
now_price AS (SELECT key, value.price AS price FROM latest_product WHERE rn = 1 AND value IS NOT NULL),
both_prices AS (
    SELECT v.customerId,
           CAST(v.productQty AS BIGINT) * CAST(a.price AS BIGINT) AS rev_then,
           CAST(v.productQty AS BIGINT) * CAST(n.price AS BIGINT) AS rev_now
    FROM valid v
    LEFT JOIN at_time a ON a."partition" = v."partition" AND a."offset" = v."offset"
    LEFT JOIN now_price n ON n.key = v.productId
    WHERE a.price IS NOT NULL OR n.price IS NOT NULL
)
SELECT customerId,
       CAST(COALESCE(SUM(rev_then), 0) AS BIGINT) AS revenue_at_order_time,
       CAST(COALESCE(SUM(rev_now), 0) AS BIGINT) AS revenue_at_current_prices,
       CAST(COALESCE(SUM(rev_now), 0) - COALESCE(SUM(rev_then), 0) AS BIGINT) AS delta
FROM both_prices GROUP BY customerId
