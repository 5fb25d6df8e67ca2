-- Daily costs with their four components, deliveries and bonus couriers.
WITH cd AS (SELECT CAST(time AS DATE) AS date, courier_id, count(*) FILTER (WHERE action = 'deliver_order') AS delivered
            FROM courier_actions GROUP BY 1, 2),
d AS (SELECT date, sum(delivered) AS deliveries, count(*) FILTER (WHERE delivered >= 5) AS bonus_couriers FROM cd GROUP BY 1),
a AS (SELECT CAST(time AS DATE) AS date, count(*) AS accepted FROM courier_actions
      WHERE action = 'accept_order'
        AND order_id NOT IN (SELECT order_id FROM user_actions WHERE action = 'cancel_order' AND order_id IS NOT NULL)
      GROUP BY 1),
x AS (SELECT d.date, CAST(coalesce(t.fixed_per_day, 0) AS DECIMAL(38,2)) AS fixed_costs,
             CAST(d.deliveries * 150 AS DECIMAL(38,2)) AS delivery_costs,
             CAST(coalesce(a.accepted * t.assembly_per_order, 0) AS DECIMAL(38,2)) AS assembly_costs,
             CAST(coalesce(d.bonus_couriers * t.bonus_per_courier, 0) AS DECIMAL(38,2)) AS bonus_costs,
             CAST(d.deliveries AS BIGINT) AS deliveries, d.bonus_couriers
      FROM d LEFT JOIN a USING (date) LEFT JOIN tariffs t ON t.month = month(d.date))
SELECT date, fixed_costs, delivery_costs, assembly_costs, bonus_costs,
       CAST(fixed_costs + delivery_costs + assembly_costs + bonus_costs AS DECIMAL(38,2)) AS costs, deliveries, bonus_couriers
FROM x ORDER BY date
