-- Catalogue value of every non-empty basket, cancelled orders included.
WITH o AS (SELECT order_id, any_value(product_ids) AS product_ids FROM shop_orders GROUP BY order_id),
u AS (SELECT order_id, unnest(product_ids) AS product_id FROM o)
SELECT u.order_id, CAST(sum(p.price) AS DECIMAL(38,2)) AS order_value
FROM u LEFT JOIN products p ON p.product_id = u.product_id GROUP BY u.order_id
