-- Validity interval of every product version.
WITH r AS (SELECT DISTINCT * FROM product_changelog),
n AS (SELECT *, lead("timestamp") OVER (PARTITION BY key ORDER BY "offset") AS valid_to FROM r)
SELECT key AS id, "offset", value.name AS name, value.price AS price, "timestamp" AS valid_from, valid_to
FROM n WHERE value IS NOT NULL
