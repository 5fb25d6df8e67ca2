-- Kept revenue pooled by ISO weekday of creation from 2022-08-26 on.
WITH kept AS (SELECT order_id, any_value(creation_time) AS creation_time, any_value(product_ids) AS product_ids
              FROM shop_orders
              WHERE order_id NOT IN (SELECT order_id FROM user_actions WHERE action = 'cancel_order' AND order_id IS NOT NULL)
              GROUP BY order_id),
u AS (SELECT CAST(creation_time AS DATE) AS date, unnest(product_ids) AS product_id FROM kept)
SELECT CAST(isodow(u.date) AS INTEGER) AS weekday_number, CAST(sum(p.price) AS DECIMAL(38,2)) AS revenue
FROM u LEFT JOIN products p ON p.product_id = u.product_id
WHERE u.date >= DATE '2022-08-26' GROUP BY 1
