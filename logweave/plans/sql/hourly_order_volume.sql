-- Per UTC hour of arrival: records, distinct order ids and units.
SELECT time_bucket(INTERVAL 1 HOUR, "timestamp") AS hour_start, COUNT(*) AS records,
       COUNT(DISTINCT id) AS distinct_ids, CAST(SUM(productQty) AS BIGINT) AS quantity
FROM (SELECT DISTINCT * FROM order_created) GROUP BY 1
