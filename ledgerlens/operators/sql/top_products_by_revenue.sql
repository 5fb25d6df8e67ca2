-- The 20 product names with the highest kept revenue (ties by name, binary order).
WITH o AS (SELECT order_id, any_value(product_ids) AS product_ids FROM shop_orders
           WHERE order_id NOT IN (SELECT order_id FROM user_actions WHERE action = 'cancel_order' AND order_id IS NOT NULL)
           GROUP BY order_id),
u AS (SELECT product_id, count(*) AS units FROM (SELECT unnest(product_ids) AS product_id FROM o) GROUP BY 1),
n AS (SELECT p.name AS product_name, sum(p.price * u.units) AS revenue
      FROM products p LEFT JOIN u USING (product_id) WHERE p.name IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_name) AS INTEGER) AS rank, product_name,
       CAST(revenue AS DECIMAL(38,2)) AS revenue
FROM n WHERE revenue IS NOT NULL ORDER BY rank LIMIT 20
