-- Value of never-cancelled orders per user and action date; every action row contributes.
WITH o AS (SELECT order_id, any_value(product_ids) AS product_ids FROM shop_orders GROUP BY order_id),
v AS (SELECT u.order_id, sum(p.price) AS order_value
      FROM (SELECT order_id, unnest(product_ids) AS product_id FROM o) u
      LEFT JOIN products p ON p.product_id = u.product_id GROUP BY u.order_id)
SELECT a.user_id, CAST(a.time AS DATE) AS date, CAST(sum(v.order_value) AS DECIMAL(38,2)) AS revenue_per_day
FROM user_actions a JOIN v ON v.order_id = a.order_id
WHERE a.order_id NOT IN (SELECT order_id FROM user_actions WHERE action = 'cancel_order' AND order_id IS NOT NULL)
GROUP BY 1, 2
