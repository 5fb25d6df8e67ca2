-- ARPU, ARPPU and AOV per day with user activity; exact half-away rounding in cents.
WITH cancelled AS (
    SELECT DISTINCT order_id FROM user_actions
    WHERE action = 'cancel_order' AND order_id IS NOT NULL
),
kept AS (
    SELECT order_id, any_value(creation_time) AS creation_time, any_value(product_ids) AS product_ids
    FROM shop_orders WHERE order_id NOT IN (SELECT order_id FROM cancelled) GROUP BY order_id
),
revenue AS (
    SELECT u.date, sum(p.price) AS revenue
    FROM (SELECT CAST(creation_time AS DATE) AS date, unnest(product_ids) AS product_id FROM kept) u
    LEFT JOIN products p ON p.product_id = u.product_id GROUP BY u.date
),
users AS (
    SELECT CAST(time AS DATE) AS date, count(DISTINCT user_id) AS unique_users FROM user_actions GROUP BY 1
),
paying AS (
    SELECT CAST(k.creation_time AS DATE) AS date, count(*) AS number_of_orders, count(DISTINCT a.user_id) AS paying_users
    FROM kept k JOIN user_actions a ON a.order_id = k.order_id GROUP BY 1
),
j AS (
    SELECT u.date, CAST(r.revenue * 100 AS HUGEINT) AS rc, u.unique_users, p.paying_users, p.number_of_orders
    FROM users u LEFT JOIN paying p USING (date) LEFT JOIN revenue r USING (date)
)
SELECT date,
    CASE WHEN rc IS NULL OR coalesce(unique_users, 0) = 0 THEN NULL
         ELSE CAST(sign(rc) * ((2 * abs(rc) + unique_users) // (2 * unique_users)) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) END AS arpu,
    CASE WHEN rc IS NULL OR coalesce(paying_users, 0) = 0 THEN NULL
         ELSE CAST(sign(rc) * ((2 * abs(rc) + paying_users) // (2 * paying_users)) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) END AS arppu,
    CASE WHEN rc IS NULL OR coalesce(number_of_orders, 0) = 0 THEN NULL
         ELSE CAST(sign(rc) * ((2 * abs(rc) + number_of_orders) // (2 * number_of_orders)) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) END AS aov
FROM j ORDER BY date
