-- Cancelled orders: first cancellation time and number of exact 'cancel_order' rows.
SELECT order_id, min(time) AS first_cancel_time, count(*) AS cancel_rows
FROM user_actions WHERE action = 'cancel_order' AND order_id IS NOT NULL GROUP BY order_id
