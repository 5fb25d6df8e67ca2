-- The 100 users with the highest lifetime value of never-cancelled orders.
WITH c AS (SELECT DISTINCT order_id FROM user_actions WHERE action = 'cancel_order' AND order_id IS NOT NULL),
o AS (SELECT order_id, any_value(product_ids) AS product_ids FROM shop_orders
      WHERE order_id NOT IN (SELECT order_id FROM c) GROUP BY order_id),
v AS (SELECT u.order_id, sum(p.price) AS order_value
      FROM (SELECT order_id, unnest(product_ids) AS product_id FROM o) u
      LEFT JOIN products p ON p.product_id = u.product_id GROUP BY u.order_id),
uo AS (SELECT DISTINCT a.user_id, a.order_id FROM user_actions a JOIN o ON o.order_id = a.order_id),
s AS (SELECT uo.user_id, sum(v.order_value) AS lifetime_revenue FROM uo LEFT JOIN v USING (order_id) GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY lifetime_revenue DESC, user_id) AS INTEGER) AS rank, user_id,
       CAST(lifetime_revenue AS DECIMAL(38,2)) AS lifetime_revenue
FROM s WHERE lifetime_revenue IS NOT NULL ORDER BY rank LIMIT 100
