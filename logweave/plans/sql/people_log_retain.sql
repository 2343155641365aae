-- People records within their topic's retention (delete topics only).
WITH latest AS (SELECT MAX("timestamp") AS t FROM people_log)
SELECT DISTINCT p.* FROM people_log p
LEFT JOIN topic_config c ON c.topic = p.topic AND c.cleanup_policy = 'delete'
WHERE c.topic IS NULL OR p."timestamp" >= (SELECT t FROM latest) - to_microseconds(c.retention_ms * 1000)
