-- The ten products most often in one kept basket with each product.
WITH i AS (
  SELECT DISTINCT s.order_id, u.product_id
  FROM shop_orders s, unnest(s.product_ids) AS u(product_id) JOIN products p ON p.product_id = u.product_id
  WHERE s.order_id NOT IN (SELECT order_id FROM user_actions WHERE action = 'cancel_order' AND order_id IS NOT NULL)
), t AS (SELECT product_id, count(*) AS orders FROM i GROUP BY product_id),
c AS (
  SELECT a.product_id, b.product_id AS companion_id, count(*) AS n
  FROM i a JOIN i b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY ALL
), r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY n DESC, companion_id) AS place FROM c)
SELECT r.product_id, CAST(place AS INTEGER) AS rank, companion_id, n AS orders_together,
       CAST(CAST((20000 * n + t.orders) // (2 * t.orders) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(38,2)) AS share
FROM r JOIN t ON t.product_id = r.product_id WHERE place <= 10
