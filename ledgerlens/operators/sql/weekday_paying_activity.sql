-- Paying activity pooled by ISO weekday of creation from 2022-08-26 on.
WITH k AS (SELECT order_id, any_value(creation_time) AS creation_time FROM shop_orders
           WHERE order_id NOT IN (SELECT order_id FROM user_actions WHERE action = 'cancel_order' AND order_id IS NOT NULL)
           GROUP BY order_id)
SELECT CAST(isodow(CAST(k.creation_time AS DATE)) AS INTEGER) AS weekday_number, count(*) AS number_of_orders,
       count(DISTINCT a.user_id) AS paying_users
FROM k JOIN user_actions a ON a.order_id = k.order_id
WHERE CAST(k.creation_time AS DATE) >= DATE '2022-08-26' GROUP BY 1
