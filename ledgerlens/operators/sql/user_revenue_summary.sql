-- Per-user first days, distinct kept orders and their total value (each order once).
WITH c AS (SELECT DISTINCT order_id FROM user_actions WHERE action = 'cancel_order' AND order_id IS NOT NULL),
o AS (SELECT order_id, any_value(product_ids) AS product_ids FROM shop_orders
      WHERE order_id NOT IN (SELECT order_id FROM c) GROUP BY order_id),
v AS (SELECT u.order_id, sum(p.price) AS order_value
      FROM (SELECT order_id, unnest(product_ids) AS product_id FROM o) u
      LEFT JOIN products p ON p.product_id = u.product_id GROUP BY u.order_id),
uo AS (SELECT DISTINCT a.user_id, a.order_id FROM user_actions a JOIN o ON o.order_id = a.order_id),
s AS (SELECT uo.user_id, count(*) AS kept_orders, sum(v.order_value) AS lifetime_revenue
      FROM uo LEFT JOIN v USING (order_id) GROUP BY 1),
f AS (SELECT user_id, CAST(min(time) AS DATE) AS first_date FROM user_actions GROUP BY user_id),
fp AS (SELECT user_id, CAST(min(time) AS DATE) AS first_paid_date FROM user_actions
       WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM c) GROUP BY user_id)
SELECT f.user_id, f.first_date, fp.first_paid_date, coalesce(s.kept_orders, 0) AS kept_orders,
       CAST(s.lifetime_revenue AS DECIMAL(38,2)) AS lifetime_revenue
FROM f LEFT JOIN fp USING (user_id) LEFT JOIN s USING (user_id)
