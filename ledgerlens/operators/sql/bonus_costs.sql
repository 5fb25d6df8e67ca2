-- Daily bonuses: qualifying couriers times the month's bonus.
WITH b AS (SELECT CAST(time AS DATE) AS date, courier_id FROM courier_actions
           WHERE action = 'deliver_order' GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT b.date, CAST(count(*) * any_value(t.bonus_per_courier) AS DECIMAL(38,2)) AS bonus_costs
FROM b LEFT JOIN tariffs t ON t.month = month(b.date) GROUP BY b.date
