-- Per UTC hour of event time: records, valid records and their share.
WITH r AS (SELECT DISTINCT * FROM order_created),
h AS (SELECT *, createdMs - ((createdMs % 3600000) + 3600000) % 3600000 AS start_ms FROM r)
SELECT make_timestamp(start_ms * 1000) AS hour_start, COUNT(*) AS orders,
       COUNT(*) FILTER (WHERE CAST(('0x' || substr(md5('42:' || CAST(id AS VARCHAR)), 1, 8)) AS UBIGINT) / 4294967296.0 <= 0.5) AS valid_orders,
       CAST(COUNT(*) FILTER (WHERE CAST(('0x' || substr(md5('42:' || CAST(id AS VARCHAR)), 1, 8)) AS UBIGINT) / 4294967296.0 <= 0.5) AS DOUBLE) / COUNT(*) AS valid_share
FROM h GROUP BY start_ms
