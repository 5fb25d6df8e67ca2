-- Orders paid on their creation day and refunded on the day of their first cancellation.
WITH o AS (SELECT order_id, any_value(creation_time) AS creation_time, any_value(product_ids) AS product_ids FROM shop_orders GROUP BY order_id),
v AS (
  SELECT o.order_id, CAST(o.creation_time AS DATE) AS date, coalesce(sum(p.price), 0) AS amount
  FROM o LEFT JOIN (SELECT order_id, unnest(product_ids) AS product_id FROM o) u ON u.order_id = o.order_id
         LEFT JOIN products p ON p.product_id = u.product_id GROUP BY ALL
), c AS (SELECT order_id, CAST(min(time) AS DATE) AS date FROM user_actions WHERE action = 'cancel_order' GROUP BY order_id),
b AS (
  SELECT date, amount AS paid, 0 AS refunded FROM v
  UNION ALL SELECT c.date, 0, amount FROM v JOIN c ON c.order_id = v.order_id
)
SELECT date, CAST(sum(paid) AS DECIMAL(38,2)) AS payments, CAST(sum(refunded) AS DECIMAL(38,2)) AS refunds,
       CAST(sum(paid) - sum(refunded) AS DECIMAL(38,2)) AS net,
       CAST(sum(sum(paid) - sum(refunded)) OVER (ORDER BY date) AS DECIMAL(38,2)) AS balance
FROM b GROUP BY date
