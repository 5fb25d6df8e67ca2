-- Orders per creation date, how many were ever cancelled, and the cancelled percentage.
WITH o AS (SELECT order_id, CAST(any_value(creation_time) AS DATE) AS date FROM shop_orders GROUP BY order_id),
c AS (SELECT DISTINCT order_id FROM user_actions WHERE action = 'cancel_order' AND order_id IS NOT NULL),
d AS (SELECT o.date, count(*) AS orders, count(c.order_id) AS cancelled FROM o LEFT JOIN c USING (order_id) GROUP BY 1)
SELECT date, orders, cancelled,
       CAST((20000 * CAST(cancelled AS HUGEINT) + orders) // (2 * orders) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS cancel_rate
FROM d
