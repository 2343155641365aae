-- Distinct order records per customer, valid or not.
SELECT customerId, COUNT(*) AS orders FROM (SELECT DISTINCT * FROM order_created) GROUP BY customerId
