-- Bonus days, bonus amount and deliveries on bonus days per courier.
WITH b AS (SELECT CAST(time AS DATE) AS date, courier_id, count(*) AS orders_count FROM courier_actions
           WHERE action = 'deliver_order' GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT b.courier_id, count(*) AS bonus_days,
       CAST(sum(coalesce(t.bonus_per_courier, 0)) AS DECIMAL(38,2)) AS bonus_amount,
       CAST(sum(b.orders_count) AS BIGINT) AS deliveries_on_bonus_days
FROM b LEFT JOIN tariffs t ON t.month = month(b.date) GROUP BY 1
