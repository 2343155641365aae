-- Revenue per customer over one-hour windows starting every ten minutes.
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
slot AS (SELECT *, createdMs - ((createdMs % 600000) + 600000) % 600000 AS slot_ms FROM priced),
expanded AS (SELECT s.*, s.slot_ms - k * 600000 AS start_ms FROM slot s, range(6) t(k))
SELECT customerId, make_timestamp(start_ms * 1000) AS window_start,
       make_timestamp((start_ms + 3600000) * 1000) AS window_end,
       COUNT(*) AS orders, CAST(SUM(revenue) AS BIGINT) AS revenue
FROM expanded GROUP BY customerId, start_ms
