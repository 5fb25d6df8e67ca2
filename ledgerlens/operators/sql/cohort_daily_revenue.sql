-- Revenue and paying users per first-activity cohort and activity day.
WITH o AS (SELECT order_id, any_value(product_ids) AS product_ids FROM shop_orders GROUP BY order_id),
v AS (SELECT u.order_id, sum(p.price) AS order_value
      FROM (SELECT order_id, unnest(product_ids) AS product_id FROM o) u
      LEFT JOIN products p ON p.product_id = u.product_id GROUP BY u.order_id),
d AS (SELECT a.user_id, CAST(a.time AS DATE) AS date, sum(v.order_value) AS revenue_per_day
      FROM user_actions a JOIN v ON v.order_id = a.order_id
      WHERE a.order_id NOT IN (SELECT order_id FROM user_actions WHERE action = 'cancel_order' AND order_id IS NOT NULL)
      GROUP BY 1, 2),
f AS (SELECT user_id, CAST(min(time) AS DATE) AS cohort_date FROM user_actions GROUP BY user_id)
SELECT f.cohort_date, d.date, CAST(d.date - f.cohort_date AS INTEGER) AS days_since,
       CAST(sum(d.revenue_per_day) AS DECIMAL(38,2)) AS revenue, count(DISTINCT d.user_id) AS paying_users
FROM d JOIN f USING (user_id) GROUP BY 1, 2
