-- Units and kept revenue per creation day and catalogue product.
WITH o AS (SELECT order_id, any_value(creation_time) AS creation_time, any_value(product_ids) AS product_ids
           FROM shop_orders
           WHERE order_id NOT IN (SELECT order_id FROM user_actions WHERE action = 'cancel_order' AND order_id IS NOT NULL)
           GROUP BY order_id),
u AS (SELECT CAST(creation_time AS DATE) AS date, unnest(product_ids) AS product_id FROM o),
g AS (SELECT date, product_id, count(*) AS units FROM u GROUP BY 1, 2)
SELECT g.date, g.product_id, g.units, CAST(g.units * p.price AS DECIMAL(38,2)) AS revenue
FROM g JOIN products p USING (product_id)
