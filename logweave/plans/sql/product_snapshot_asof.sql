-- The product table as it stood at 2026-03-05 12:00 UTC.
WITH latest AS (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY "offset" DESC) AS rn
    FROM product_changelog WHERE "timestamp" <= TIMESTAMPTZ '2026-03-05 12:00:00+00'
)
SELECT key AS id, value.name AS name, value.price AS price, "offset", "timestamp"
FROM latest WHERE rn = 1 AND value IS NOT NULL
