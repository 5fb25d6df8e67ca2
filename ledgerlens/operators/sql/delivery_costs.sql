-- Delivery pay of 150 per 'deliver_order' row per day.
SELECT CAST(time AS DATE) AS date, CAST(count(*) * 150 AS DECIMAL(38,2)) AS delivery_costs
FROM courier_actions WHERE action = 'deliver_order' GROUP BY 1
