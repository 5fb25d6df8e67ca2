-- Distinct kept orders per creation date, empty baskets included.
SELECT CAST(creation_time AS DATE) AS date, count(DISTINCT order_id) AS number_of_orders
FROM shop_orders
WHERE order_id NOT IN (SELECT order_id FROM user_actions WHERE action = 'cancel_order' AND order_id IS NOT NULL)
GROUP BY 1
