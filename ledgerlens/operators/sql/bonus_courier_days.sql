-- Courier-days with at least 5 'deliver_order' rows.
SELECT CAST(time AS DATE) AS date, courier_id, count(*) AS orders_count
FROM courier_actions WHERE action = 'deliver_order' GROUP BY 1, 2 HAVING count(*) >= 5
