-- Revenue, VAT, delivery pay and assembly costs of every order.
WITH o AS (SELECT order_id, any_value(creation_time) AS creation_time, any_value(product_ids) AS product_ids FROM shop_orders GROUP BY order_id),
c AS (SELECT DISTINCT order_id, TRUE AS cancelled FROM user_actions WHERE action = 'cancel_order' AND order_id IS NOT NULL),
x AS (SELECT p.product_id, p.price, coalesce(v.vat_percentage, 20) AS rate, CAST(p.price * 100 AS HUGEINT) AS cents
      FROM products p LEFT JOIN vat_rates v ON v.name = p.name),
g AS (SELECT product_id, price, CAST(((2 * cents * rate + 100 + rate) // (2 * (100 + rate))) AS DECIMAL(30,0)) * CAST(0.01 AS DECIMAL(3,2)) AS tax FROM x),
s AS (SELECT u.order_id, sum(g.price) AS revenue, sum(g.tax) AS tax
      FROM (SELECT order_id, unnest(product_ids) AS product_id FROM o) u JOIN g ON g.product_id = u.product_id GROUP BY u.order_id),
a AS (SELECT order_id, 150 * count(*) FILTER (WHERE action = 'deliver_order') AS delivery,
             sum(assembly_per_order) FILTER (WHERE action = 'accept_order') AS assembly
      FROM courier_actions LEFT JOIN tariffs ON month(time) = tariffs.month GROUP BY order_id),
r AS (
  SELECT o.order_id, CAST(creation_time AS DATE) AS creation_date, coalesce(cancelled, FALSE) AS cancelled,
         CASE WHEN cancelled THEN 0 ELSE coalesce(revenue, 0) END AS revenue, CASE WHEN cancelled THEN 0 ELSE coalesce(tax, 0) END AS tax,
         coalesce(delivery, 0) AS delivery_costs, CASE WHEN cancelled THEN 0 ELSE coalesce(assembly, 0) END AS assembly_costs
  FROM o LEFT JOIN c ON c.order_id = o.order_id LEFT JOIN s ON s.order_id = o.order_id LEFT JOIN a ON a.order_id = o.order_id
)
SELECT order_id, creation_date, cancelled, CAST(revenue AS DECIMAL(38,2)) AS revenue, CAST(tax AS DECIMAL(38,2)) AS tax,
       CAST(delivery_costs AS DECIMAL(38,2)) AS delivery_costs, CAST(assembly_costs AS DECIMAL(38,2)) AS assembly_costs,
       CAST(revenue - tax - delivery_costs - assembly_costs AS DECIMAL(38,2)) AS contribution
FROM r
