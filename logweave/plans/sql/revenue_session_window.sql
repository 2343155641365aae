-- Revenue per customer per activity session, closed after more than thirty minutes without orders.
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
gaps AS (
    SELECT *, CASE WHEN createdMs - lag(createdMs) OVER (PARTITION BY customerId ORDER BY createdMs) <= 1800000
                   THEN 0 ELSE 1 END AS opens
    FROM priced
),
numbered AS (
    SELECT *, SUM(opens) OVER (PARTITION BY customerId ORDER BY createdMs, opens DESC
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
    FROM gaps
)
SELECT customerId, make_timestamp(MIN(createdMs) * 1000) AS session_start,
       make_timestamp((MAX(createdMs) + 1800000) * 1000) AS session_end,
       COUNT(*) AS orders, CAST(SUM(revenue) AS BIGINT) AS revenue
FROM numbered GROUP BY customerId, session_no
