-- Daily kept revenue, running total and percent change on the previous listed day.
-- Ratios are rounded exactly in whole cents: (2|N| + |D|) // (2|D|) with N, D in cents.
WITH cancelled AS (
    SELECT DISTINCT order_id FROM user_actions
    WHERE action = 'cancel_order' AND order_id IS NOT NULL
),
orders_once AS (
    SELECT order_id, any_value(creation_time) AS creation_time, any_value(product_ids) AS product_ids
    FROM shop_orders GROUP BY order_id
),
units AS (
    SELECT CAST(o.creation_time AS DATE) AS date, unnest(o.product_ids) AS product_id
    FROM orders_once o WHERE o.order_id NOT IN (SELECT order_id FROM cancelled)
),
daily AS (
    SELECT u.date, CAST(sum(p.price) AS DECIMAL(38,2)) AS revenue
    FROM units u LEFT JOIN products p ON p.product_id = u.product_id
    GROUP BY u.date
),
framed AS (
    SELECT date, revenue,
           sum(revenue) OVER (ORDER BY date) AS total_revenue,
           lag(revenue) OVER (ORDER BY date) AS prev
    FROM daily
)
SELECT date, revenue, CAST(total_revenue AS DECIMAL(38,2)) AS total_revenue,
       CASE WHEN prev IS NULL OR revenue IS NULL OR prev = 0 THEN NULL
            ELSE CAST(sign(revenue - prev) * sign(prev)
                      * ((20000 * abs(CAST((revenue - prev) * 100 AS HUGEINT)) + abs(CAST(prev * 100 AS HUGEINT)))
                         // (2 * abs(CAST(prev * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2))
       END AS revenue_change
FROM framed ORDER BY date
