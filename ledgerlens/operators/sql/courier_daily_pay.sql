-- Delivery pay (150 each) and daily bonus per courier-day with at least one delivery.
WITH d AS (SELECT CAST(time AS DATE) AS date, courier_id, count(*) AS deliveries
           FROM courier_actions WHERE action = 'deliver_order' GROUP BY 1, 2)
SELECT d.date, d.courier_id, d.deliveries, CAST(d.deliveries * 150 AS DECIMAL(38,2)) AS delivery_pay,
       CAST(CASE WHEN d.deliveries >= 5 THEN coalesce(t.bonus_per_courier, 0) ELSE 0 END AS DECIMAL(38,2)) AS bonus,
       CAST(d.deliveries * 150 + CASE WHEN d.deliveries >= 5 THEN coalesce(t.bonus_per_courier, 0) ELSE 0 END AS DECIMAL(38,2)) AS total_pay
FROM d LEFT JOIN tariffs t ON t.month = month(d.date)
