-- Kept orders without delivery, cancelled orders with one, and deliveries paid more than once.
WITH o AS (SELECT order_id, any_value(product_ids) AS product_ids FROM shop_orders GROUP BY order_id),
v AS (
  SELECT o.order_id, coalesce(sum(p.price), 0) AS amount
  FROM o LEFT JOIN (SELECT order_id, unnest(product_ids) AS product_id FROM o) u ON u.order_id = o.order_id
         LEFT JOIN products p ON p.product_id = u.product_id GROUP BY o.order_id
), c AS (SELECT DISTINCT order_id FROM user_actions WHERE action = 'cancel_order' AND order_id IS NOT NULL),
d AS (SELECT order_id, count(*) AS n FROM courier_actions WHERE action = 'deliver_order' AND order_id IS NOT NULL GROUP BY order_id)
SELECT order_id, 'paid_not_delivered' AS exception, CAST(amount AS DECIMAL(38,2)) AS amount
FROM v JOIN o USING (order_id) WHERE len(product_ids) > 0 AND order_id NOT IN (FROM c) AND order_id NOT IN (SELECT order_id FROM d)
UNION ALL
SELECT order_id, 'delivered_but_cancelled', amount FROM v WHERE order_id IN (FROM c) AND order_id IN (SELECT order_id FROM d)
UNION ALL
SELECT order_id, 'delivery_paid_repeatedly', 150 * (n - 1) FROM d WHERE n > 1
