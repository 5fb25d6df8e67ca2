-- One row per basket element of every distinct order.
WITH o AS (SELECT order_id, any_value(creation_time) AS creation_time, any_value(product_ids) AS product_ids
           FROM shop_orders GROUP BY order_id)
SELECT order_id, CAST(creation_time AS DATE) AS date, unnest(product_ids) AS product_id FROM o
