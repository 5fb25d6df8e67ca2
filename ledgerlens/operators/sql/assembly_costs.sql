-- Assembly cost of accepted, never-cancelled orders per acceptance day.
SELECT a.date, CAST(a.n * t.assembly_per_order AS DECIMAL(38,2)) AS assembly_costs
FROM (SELECT CAST(time AS DATE) AS date, count(*) AS n FROM courier_actions
      WHERE action = 'accept_order'
        AND order_id NOT IN (SELECT order_id FROM user_actions WHERE action = 'cancel_order' AND order_id IS NOT NULL)
      GROUP BY 1) a
LEFT JOIN tariffs t ON t.month = month(a.date)
