-- Daily kept revenue and the VAT it contains, VAT rounded per unit.
WITH o AS (SELECT order_id, any_value(creation_time) AS creation_time, any_value(product_ids) AS product_ids
           FROM shop_orders
           WHERE order_id NOT IN (SELECT order_id FROM user_actions WHERE action = 'cancel_order' AND order_id IS NOT NULL)
           GROUP BY order_id),
u AS (SELECT CAST(creation_time AS DATE) AS date, unnest(product_ids) AS product_id FROM o),
x AS (SELECT u.date, p.price, coalesce(v.vat_percentage, 20) AS r, CAST(p.price * 100 AS HUGEINT) AS pc
      FROM u LEFT JOIN products p ON p.product_id = u.product_id LEFT JOIN vat_rates v ON v.name = p.name)
SELECT date, CAST(sum(price) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(CAST(sign(pc) * ((2 * abs(pc) * r + (100 + r)) // (2 * (100 + r))) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2))) AS DECIMAL(38,2)) AS tax
FROM x GROUP BY date
