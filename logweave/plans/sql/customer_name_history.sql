-- Validity interval of every customer version.
WITH r AS (SELECT DISTINCT * FROM customer_changelog),
n AS (SELECT *, lead("timestamp") OVER (PARTITION BY key ORDER BY "offset") AS valid_to FROM r)
SELECT key AS id, "offset", value.name AS name, "timestamp" AS valid_from, valid_to
FROM n WHERE value IS NOT NULL
