-- Never-cancelled orders, one row each.
SELECT order_id, any_value(creation_time) AS creation_time, any_value(product_ids) AS product_ids
FROM shop_orders
WHERE order_id NOT IN (SELECT order_id FROM user_actions WHERE action = 'cancel_order' AND order_id IS NOT NULL)
GROUP BY order_id
