-- Counts and sums at each stage of the revenue pipeline, in one row.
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
)
SELECT (SELECT COUNT(*) FROM order_created) AS "rows",
       (SELECT COUNT(*) FROM records) AS records,
       (SELECT COUNT(*) FROM valid) AS valid_orders,
       (SELECT COUNT(*) FROM priced) AS priced_orders,
       (SELECT CAST(COALESCE(SUM(revenue), 0) AS BIGINT) FROM priced) AS revenue
