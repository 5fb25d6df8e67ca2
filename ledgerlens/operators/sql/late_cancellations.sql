-- Orders first cancelled on a later date than created, with value and whether delivered before the cancel.
WITH c AS (SELECT order_id, min(time) AS fct FROM user_actions
           WHERE action = 'cancel_order' AND order_id IS NOT NULL GROUP BY order_id),
o AS (SELECT order_id, any_value(creation_time) AS creation_time, any_value(product_ids) AS product_ids
      FROM shop_orders GROUP BY order_id),
v AS (SELECT u.order_id, sum(p.price) AS order_value
      FROM (SELECT order_id, unnest(product_ids) AS product_id FROM o) u
      LEFT JOIN products p ON p.product_id = u.product_id GROUP BY u.order_id),
late AS (SELECT o.order_id, CAST(o.creation_time AS DATE) AS creation_date, CAST(c.fct AS DATE) AS first_cancel_date, c.fct
         FROM o JOIN c USING (order_id) WHERE CAST(c.fct AS DATE) > CAST(o.creation_time AS DATE))
SELECT l.order_id, l.creation_date, l.first_cancel_date,
       CAST(l.first_cancel_date - l.creation_date AS INTEGER) AS days_late,
       CAST(v.order_value AS DECIMAL(38,2)) AS order_value,
       EXISTS (SELECT 1 FROM courier_actions ca WHERE ca.order_id = l.order_id
               AND ca.action = 'deliver_order' AND ca.time < l.fct) AS delivered
FROM late l LEFT JOIN v USING (order_id)
