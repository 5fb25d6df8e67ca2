-- Each user's first day of activity on a never-cancelled order.
SELECT user_id, CAST(min(time) AS DATE) AS first_paid_date FROM user_actions
WHERE order_id IS NOT NULL
  AND order_id NOT IN (SELECT order_id FROM user_actions WHERE action = 'cancel_order' AND order_id IS NOT NULL)
GROUP BY user_id
