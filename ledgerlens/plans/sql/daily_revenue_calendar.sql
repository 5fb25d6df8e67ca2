-- Kept revenue on every calendar day of the order period, running total and change on the previous day.
WITH kept AS (SELECT order_id, any_value(creation_time) AS creation_time, any_value(product_ids) AS product_ids
              FROM shop_orders
              WHERE order_id NOT IN (SELECT order_id FROM user_actions WHERE action = 'cancel_order' AND order_id IS NOT NULL)
              GROUP BY order_id),
r AS (SELECT u.date, sum(p.price) AS revenue
      FROM (SELECT CAST(creation_time AS DATE) AS date, unnest(product_ids) AS product_id FROM kept) u
      LEFT JOIN products p ON p.product_id = u.product_id GROUP BY u.date),
cal AS (SELECT CAST(unnest(generate_series(min(CAST(creation_time AS DATE)), max(CAST(creation_time AS DATE)), INTERVAL 1 DAY)) AS DATE) AS date
        FROM shop_orders),
f AS (SELECT cal.date, coalesce(r.revenue, 0) AS revenue FROM cal LEFT JOIN r USING (date)),
w AS (SELECT date, revenue, sum(revenue) OVER (ORDER BY date) AS total_revenue,
             CAST(lag(revenue) OVER (ORDER BY date) * 100 AS HUGEINT) AS pc, CAST(revenue * 100 AS HUGEINT) AS rc FROM f)
SELECT date, CAST(revenue AS DECIMAL(38,2)) AS revenue, CAST(total_revenue AS DECIMAL(38,2)) AS total_revenue,
    CASE WHEN pc IS NULL OR pc = 0 THEN NULL
         ELSE CAST(sign(rc - pc) * sign(pc) * ((20000 * abs(rc - pc) + abs(pc)) // (2 * abs(pc))) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) END
        AS revenue_change
FROM w ORDER BY date
