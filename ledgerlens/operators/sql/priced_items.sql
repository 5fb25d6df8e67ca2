-- Units of kept orders with catalogue name and price (NULL for unknown ids).
WITH o AS (SELECT order_id, any_value(creation_time) AS creation_time, any_value(product_ids) AS product_ids
           FROM shop_orders
           WHERE order_id NOT IN (SELECT order_id FROM user_actions WHERE action = 'cancel_order' AND order_id IS NOT NULL)
           GROUP BY order_id),
u AS (SELECT order_id, CAST(creation_time AS DATE) AS date, unnest(product_ids) AS product_id FROM o)
SELECT u.order_id, u.date, u.product_id, p.name, p.price FROM u LEFT JOIN products p ON p.product_id = u.product_id
