-- Revenue, costs, VAT and gross profit per calendar month; cost days without sales count.
WITH cancelled AS (SELECT DISTINCT order_id FROM user_actions WHERE action = 'cancel_order' AND order_id IS NOT NULL),
kept AS (SELECT order_id, any_value(creation_time) AS creation_time, any_value(product_ids) AS product_ids
         FROM shop_orders WHERE order_id NOT IN (SELECT order_id FROM cancelled) GROUP BY order_id),
priced AS (SELECT u.date, p.price, coalesce(v.vat_percentage, 20) AS rate, CAST(p.price * 100 AS HUGEINT) AS pc
           FROM (SELECT CAST(creation_time AS DATE) AS date, unnest(product_ids) AS product_id FROM kept) u
           LEFT JOIN products p ON p.product_id = u.product_id LEFT JOIN vat_rates v ON v.name = p.name),
rt AS (SELECT date, sum(price) AS revenue,
              sum(CAST(sign(pc) * ((2 * abs(pc) * rate + (100 + rate)) // (2 * (100 + rate))) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2))) AS tax
       FROM priced GROUP BY date),
cd AS (SELECT CAST(time AS DATE) AS date, courier_id, count(*) FILTER (WHERE action = 'deliver_order') AS delivered
       FROM courier_actions GROUP BY 1, 2),
days AS (SELECT date, sum(delivered) AS deliveries, count(*) FILTER (WHERE delivered >= 5) AS bonus_couriers FROM cd GROUP BY 1),
acc AS (SELECT CAST(time AS DATE) AS date, count(*) AS accepted FROM courier_actions
        WHERE action = 'accept_order' AND order_id NOT IN (SELECT order_id FROM cancelled) GROUP BY 1),
costs AS (SELECT d.date, coalesce(t.fixed_per_day, 0) + d.deliveries * 150 + coalesce(a.accepted * t.assembly_per_order, 0)
                 + coalesce(d.bonus_couriers * t.bonus_per_courier, 0) AS costs
          FROM days d LEFT JOIN acc a USING (date) LEFT JOIN tariffs t ON t.month = month(d.date)),
m AS (SELECT month_start, coalesce(sum(revenue), 0) AS revenue, coalesce(sum(costs), 0) AS costs, coalesce(sum(tax), 0) AS tax
      FROM (SELECT CAST(date_trunc('month', date) AS DATE) AS month_start, revenue, tax, NULL AS costs FROM rt
            UNION ALL
            SELECT CAST(date_trunc('month', date) AS DATE), NULL, NULL, costs FROM costs) GROUP BY 1),
g AS (SELECT *, revenue - costs - tax AS gross_profit FROM m)
SELECT month_start, CAST(revenue AS DECIMAL(38,2)) AS revenue, CAST(costs AS DECIMAL(38,2)) AS costs, CAST(tax AS DECIMAL(38,2)) AS tax,
    CAST(gross_profit AS DECIMAL(38,2)) AS gross_profit,
    CASE WHEN revenue = 0 THEN NULL
         ELSE CAST(sign(gross_profit) * ((20000 * abs(CAST(gross_profit * 100 AS HUGEINT)) + CAST(revenue * 100 AS HUGEINT))
                   // (2 * CAST(revenue * 100 AS HUGEINT))) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) END AS gross_profit_ratio
FROM g ORDER BY month_start
