-- Product revenue and rounded share; rows below a 0.5 % share fold into 'ДРУГОЕ' ("other").
WITH cancelled AS (
    SELECT DISTINCT order_id FROM user_actions
    WHERE action = 'cancel_order' AND order_id IS NOT NULL
),
kept AS (
    SELECT order_id, any_value(product_ids) AS product_ids
    FROM shop_orders WHERE order_id NOT IN (SELECT order_id FROM cancelled) GROUP BY order_id
),
units AS (
    SELECT product_id, count(*) AS units FROM (SELECT unnest(product_ids) AS product_id FROM kept) GROUP BY 1
),
r AS (
    SELECT p.name AS product_name, p.price * u.units AS revenue, CAST(p.price * u.units * 100 AS HUGEINT) AS rc
    FROM products p LEFT JOIN units u ON u.product_id = p.product_id
),
t AS (SELECT sum(rc) AS tc FROM r),
s AS (
    SELECT product_name, revenue,
        CASE WHEN rc IS NULL OR tc IS NULL OR tc = 0 THEN NULL
             ELSE CAST(sign(rc) * sign(tc) * ((20000 * abs(rc) + abs(tc)) // (2 * abs(tc))) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) END AS share
    FROM r, t
)
SELECT CASE WHEN share < 0.5 THEN 'ДРУГОЕ' ELSE product_name END AS product_name,
       CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue, CAST(sum(share) AS DECIMAL(38,2)) AS share_in_revenue
FROM s GROUP BY 1 ORDER BY revenue DESC NULLS FIRST
