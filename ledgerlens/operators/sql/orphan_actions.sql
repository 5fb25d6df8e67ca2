-- User and courier events naming orders that are not in shop_orders.
SELECT 'user_actions' AS source, order_id, count(*) AS rows, min(time) AS first_time, max(time) AS last_time
FROM user_actions WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders) GROUP BY order_id
UNION ALL
SELECT 'courier_actions' AS source, order_id, count(*) AS rows, min(time) AS first_time, max(time) AS last_time
FROM courier_actions WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders) GROUP BY order_id
