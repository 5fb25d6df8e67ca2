-- Kept orders counted through their user actions, and distinct users behind them, per creation date.
WITH k AS (SELECT order_id, any_value(creation_time) AS creation_time FROM shop_orders
           WHERE order_id NOT IN (SELECT order_id FROM user_actions WHERE action = 'cancel_order' AND order_id IS NOT NULL)
           GROUP BY order_id)
SELECT CAST(k.creation_time AS DATE) AS date, count(*) AS number_of_orders, count(DISTINCT a.user_id) AS paying_users
FROM k JOIN user_actions a ON a.order_id = k.order_id GROUP BY 1
