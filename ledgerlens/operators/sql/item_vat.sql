-- Units of kept orders with VAT rate (exact name, else 20) and VAT in the price, rounded per unit.
WITH o AS (SELECT order_id, any_value(creation_time) AS creation_time, any_value(product_ids) AS product_ids
           FROM shop_orders
           WHERE order_id NOT IN (SELECT order_id FROM user_actions WHERE action = 'cancel_order' AND order_id IS NOT NULL)
           GROUP BY order_id),
u AS (SELECT order_id, CAST(creation_time AS DATE) AS date, unnest(product_ids) AS product_id FROM o),
x AS (SELECT u.order_id, u.date, u.product_id, p.name, p.price, CAST(coalesce(v.vat_percentage, 20) AS INTEGER) AS vat_percentage,
             CAST(p.price * 100 AS HUGEINT) AS pc
      FROM u LEFT JOIN products p ON p.product_id = u.product_id LEFT JOIN vat_rates v ON v.name = p.name)
SELECT order_id, date, product_id, name, price, vat_percentage,
       CAST(CAST(sign(pc) * ((2 * abs(pc) * vat_percentage + (100 + vat_percentage)) // (2 * (100 + vat_percentage))) AS DECIMAL(38,0))
            * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2)) AS goods_tax
FROM x
