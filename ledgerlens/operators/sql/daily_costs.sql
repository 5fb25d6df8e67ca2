-- Fixed + delivery + assembly + bonus costs per day with courier activity.
WITH cd AS (SELECT CAST(time AS DATE) AS date, courier_id, count(*) FILTER (WHERE action = 'deliver_order') AS delivered
            FROM courier_actions GROUP BY 1, 2),
d AS (SELECT date, sum(delivered) AS deliveries, count(*) FILTER (WHERE delivered >= 5) AS bonus_couriers FROM cd GROUP BY 1),
a AS (SELECT CAST(time AS DATE) AS date, count(*) AS accepted FROM courier_actions
      WHERE action = 'accept_order'
        AND order_id NOT IN (SELECT order_id FROM user_actions WHERE action = 'cancel_order' AND order_id IS NOT NULL)
      GROUP BY 1)
SELECT d.date, CAST(coalesce(t.fixed_per_day, 0) + d.deliveries * 150 + coalesce(a.accepted * t.assembly_per_order, 0)
                    + coalesce(d.bonus_couriers * t.bonus_per_courier, 0) AS DECIMAL(38,2)) AS costs
FROM d LEFT JOIN a USING (date) LEFT JOIN tariffs t ON t.month = month(d.date)
