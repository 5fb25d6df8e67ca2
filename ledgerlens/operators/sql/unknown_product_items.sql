-- Ordered product ids missing from the catalogue, with units and distinct orders.
WITH o AS (SELECT order_id, any_value(product_ids) AS product_ids FROM shop_orders GROUP BY order_id),
u AS (SELECT order_id, unnest(product_ids) AS product_id FROM o)
SELECT product_id, count(*) AS units, count(DISTINCT order_id) AS orders
FROM u WHERE product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
GROUP BY product_id
