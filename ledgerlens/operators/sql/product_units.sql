-- Units of each product id in never-cancelled orders.
WITH o AS (SELECT order_id, any_value(product_ids) AS product_ids FROM shop_orders
           WHERE order_id NOT IN (SELECT order_id FROM user_actions WHERE action = 'cancel_order' AND order_id IS NOT NULL)
           GROUP BY order_id)
SELECT product_id, count(*) AS units FROM (SELECT unnest(product_ids) AS product_id FROM o) GROUP BY 1
