-- ARPU, ARPPU and AOV pooled by ISO weekday from 2022-08-26 on; cancellations never date-limited.
WITH cancelled AS (
    SELECT DISTINCT order_id FROM user_actions
    WHERE action = 'cancel_order' AND order_id IS NOT NULL
),
kept AS (
    SELECT order_id, any_value(creation_time) AS creation_time, any_value(product_ids) AS product_ids
    FROM shop_orders WHERE order_id NOT IN (SELECT order_id FROM cancelled) GROUP BY order_id
),
revenue AS (
    SELECT isodow(u.date) AS weekday_number, sum(p.price) AS revenue
    FROM (SELECT CAST(creation_time AS DATE) AS date, unnest(product_ids) AS product_id FROM kept) u
    LEFT JOIN products p ON p.product_id = u.product_id
    WHERE u.date >= DATE '2022-08-26' GROUP BY 1
),
users AS (
    SELECT isodow(CAST(time AS DATE)) AS weekday_number, count(DISTINCT user_id) AS unique_users
    FROM user_actions WHERE CAST(time AS DATE) >= DATE '2022-08-26' GROUP BY 1
),
paying AS (
    SELECT isodow(CAST(k.creation_time AS DATE)) AS weekday_number, count(*) AS number_of_orders,
           count(DISTINCT a.user_id) AS paying_users
    FROM kept k JOIN user_actions a ON a.order_id = k.order_id
    WHERE CAST(k.creation_time AS DATE) >= DATE '2022-08-26' GROUP BY 1
),
j AS (
    SELECT u.weekday_number, CAST(r.revenue * 100 AS HUGEINT) AS rc, u.unique_users, p.paying_users, p.number_of_orders
    FROM users u LEFT JOIN paying p USING (weekday_number) LEFT JOIN revenue r USING (weekday_number)
)
SELECT rpad(dayname(DATE '2024-01-01' + CAST(weekday_number - 1 AS INTEGER)), 9, ' ') AS weekday,
    CAST(weekday_number AS INTEGER) AS weekday_number,
    CASE WHEN rc IS NULL OR coalesce(unique_users, 0) = 0 THEN NULL
         ELSE CAST(sign(rc) * ((2 * abs(rc) + unique_users) // (2 * unique_users)) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) END AS arpu,
    CASE WHEN rc IS NULL OR coalesce(paying_users, 0) = 0 THEN NULL
         ELSE CAST(sign(rc) * ((2 * abs(rc) + paying_users) // (2 * paying_users)) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) END AS arppu,
    CASE WHEN rc IS NULL OR coalesce(number_of_orders, 0) = 0 THEN NULL
         ELSE CAST(sign(rc) * ((2 * abs(rc) + number_of_orders) // (2 * number_of_orders)) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) END AS aov
FROM j ORDER BY weekday_number
