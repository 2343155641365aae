-- The Python services' key: lower-cased title, every character outside a-z0-9 as '-'.
SELECT draft_id, regexp_replace(lower(title), '[^a-z0-9]', '-', 'g') AS slug
FROM person_draft WHERE title IS NOT NULL
