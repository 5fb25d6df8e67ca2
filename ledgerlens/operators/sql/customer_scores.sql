-- Users with a kept order: last order date, orders, value, and scores by the fifths of users with a lower value.
WITH c AS (SELECT DISTINCT order_id FROM user_actions WHERE action = 'cancel_order' AND order_id IS NOT NULL),
o AS (SELECT order_id, CAST(any_value(creation_time) AS DATE) AS date, any_value(product_ids) AS product_ids
      FROM shop_orders WHERE order_id NOT IN (SELECT order_id FROM c) GROUP BY order_id),
v AS (SELECT u.order_id, sum(p.price) AS order_value
      FROM (SELECT order_id, unnest(product_ids) AS product_id FROM o) u JOIN products p USING (product_id) GROUP BY 1),
s AS (SELECT a.user_id, max(o.date) AS last_order_date, count(*) AS kept_orders,
             CAST(coalesce(sum(v.order_value), 0) AS DECIMAL(38,2)) AS lifetime_revenue
      FROM (SELECT DISTINCT user_id, order_id FROM user_actions) a JOIN o USING (order_id) LEFT JOIN v USING (order_id)
      GROUP BY 1)
SELECT user_id, last_order_date, kept_orders, lifetime_revenue,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_order_date) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY kept_orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY lifetime_revenue) - 1) // count(*) OVER () AS INTEGER) AS value_score
FROM s
