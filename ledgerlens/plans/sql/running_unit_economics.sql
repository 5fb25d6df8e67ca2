-- Cumulative ARPU, ARPPU and AOV on the dates on which new users appear; other dates add nothing.
WITH cancelled AS (
    SELECT DISTINCT order_id FROM user_actions
    WHERE action = 'cancel_order' AND order_id IS NOT NULL
),
kept AS (
    SELECT order_id, any_value(creation_time) AS creation_time, any_value(product_ids) AS product_ids
    FROM shop_orders WHERE order_id NOT IN (SELECT order_id FROM cancelled) GROUP BY order_id
),
new_users AS (
    SELECT first_date AS date, count(*) AS new_users
    FROM (SELECT user_id, CAST(min(time) AS DATE) AS first_date FROM user_actions GROUP BY user_id) GROUP BY 1
),
new_payers AS (
    SELECT first_date AS date, count(*) AS new_payers
    FROM (SELECT user_id, CAST(min(time) AS DATE) AS first_date FROM user_actions
          WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM cancelled) GROUP BY user_id) GROUP BY 1
),
orders AS (
    SELECT CAST(creation_time AS DATE) AS date, count(*) AS orders FROM kept GROUP BY 1
),
revenue AS (
    SELECT u.date, sum(p.price) AS revenue
    FROM (SELECT CAST(creation_time AS DATE) AS date, unnest(product_ids) AS product_id FROM kept) u
    LEFT JOIN products p ON p.product_id = u.product_id GROUP BY u.date
),
run AS (
    SELECT n.date,
        sum(n.new_users) OVER w AS users,
        sum(coalesce(np.new_payers, 0)) OVER w AS payers,
        sum(coalesce(o.orders, 0)) OVER w AS orders,
        CAST(sum(r.revenue) OVER w * 100 AS HUGEINT) AS rc
    FROM new_users n LEFT JOIN new_payers np USING (date) LEFT JOIN orders o USING (date) LEFT JOIN revenue r USING (date)
    WINDOW w AS (ORDER BY n.date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT date,
    CASE WHEN rc IS NULL OR users = 0 THEN NULL
         ELSE CAST(sign(rc) * ((2 * abs(rc) + users) // (2 * users)) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) END AS running_arpu,
    CASE WHEN rc IS NULL OR payers = 0 THEN NULL
         ELSE CAST(sign(rc) * ((2 * abs(rc) + payers) // (2 * payers)) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) END AS running_arppu,
    CASE WHEN rc IS NULL OR orders = 0 THEN NULL
         ELSE CAST(sign(rc) * ((2 * abs(rc) + orders) // (2 * orders)) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) END AS running_aov
FROM run ORDER BY date
