-- All-time kept revenue of every catalogue product (NULL when unsold).
WITH o AS (SELECT order_id, any_value(product_ids) AS product_ids FROM shop_orders
           WHERE order_id NOT IN (SELECT order_id FROM user_actions WHERE action = 'cancel_order' AND order_id IS NOT NULL)
           GROUP BY order_id),
u AS (SELECT product_id, count(*) AS units FROM (SELECT unnest(product_ids) AS product_id FROM o) GROUP BY 1)
SELECT p.product_id, p.name AS product_name, CAST(p.price * u.units AS DECIMAL(38,2)) AS revenue
FROM products p LEFT JOIN u USING (product_id)
