-- Daily revenue, first-day spending of new users, and the new/returning percent split.
WITH cancelled AS (
    SELECT DISTINCT order_id FROM user_actions
    WHERE action = 'cancel_order' AND order_id IS NOT NULL
),
orders_once AS (
    SELECT order_id, any_value(creation_time) AS creation_time, any_value(product_ids) AS product_ids
    FROM shop_orders GROUP BY order_id
),
revenue AS (
    SELECT u.date, sum(p.price) AS revenue
    FROM (SELECT CAST(creation_time AS DATE) AS date, unnest(product_ids) AS product_id
          FROM orders_once WHERE order_id NOT IN (SELECT order_id FROM cancelled)) u
    LEFT JOIN products p ON p.product_id = u.product_id GROUP BY u.date
),
order_value AS (
    SELECT u.order_id, sum(p.price) AS order_value
    FROM (SELECT order_id, unnest(product_ids) AS product_id FROM orders_once) u
    LEFT JOIN products p ON p.product_id = u.product_id GROUP BY u.order_id
),
first_day AS (
    SELECT user_id, CAST(min(time) AS DATE) AS first_date FROM user_actions GROUP BY user_id
),
contrib AS (
    SELECT a.user_id, CAST(a.time AS DATE) AS date, sum(v.order_value) AS revenue_per_day
    FROM user_actions a JOIN order_value v ON v.order_id = a.order_id
    WHERE a.order_id NOT IN (SELECT order_id FROM cancelled)
    GROUP BY 1, 2
),
new_rev AS (
    SELECT c.date, sum(c.revenue_per_day) AS new_users_revenue
    FROM contrib c JOIN first_day f ON f.user_id = c.user_id AND f.first_date = c.date GROUP BY c.date
),
j AS (
    SELECT r.date, r.revenue, n.new_users_revenue,
           CAST(r.revenue * 100 AS HUGEINT) AS rc, CAST(n.new_users_revenue * 100 AS HUGEINT) AS nc
    FROM revenue r LEFT JOIN new_rev n USING (date)
)
SELECT date, CAST(revenue AS DECIMAL(38,2)) AS revenue, CAST(new_users_revenue AS DECIMAL(38,2)) AS new_users_revenue,
    CASE WHEN nc IS NULL OR rc IS NULL OR rc = 0 THEN NULL
         ELSE CAST(sign(nc) * sign(rc) * ((20000 * abs(nc) + abs(rc)) // (2 * abs(rc))) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) END
        AS new_users_revenue_share,
    CASE WHEN nc IS NULL OR rc IS NULL OR rc = 0 THEN NULL
         ELSE CAST(sign(rc - nc) * sign(rc) * ((20000 * abs(rc - nc) + abs(rc)) // (2 * abs(rc))) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) END
        AS old_users_revenue_share
FROM j ORDER BY date
