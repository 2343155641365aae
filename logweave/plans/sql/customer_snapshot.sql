-- Current customer table: last version per key, tombstoned keys absent.
WITH latest AS (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY "offset" DESC) AS rn FROM customer_changelog
)
SELECT key AS id, value.name AS name, "offset", "timestamp"
FROM latest WHERE rn = 1 AND value IS NOT NULL
