-- Per courier-day with a delivery: distinct delivered orders, hours from the first acceptance
-- to the last delivery that day, and deliveries per hour; both rounded half up to 0.01 with
-- integer arithmetic, NULL without an acceptance before the last delivery (per hour: or a span under a second).
WITH d AS (
  SELECT CAST(time AS DATE) AS date, courier_id,
         count(DISTINCT order_id) FILTER (WHERE action = 'deliver_order') AS deliveries,
         min(time) FILTER (WHERE action = 'accept_order') AS first_accept,
         max(time) FILTER (WHERE action = 'deliver_order') AS last_delivery
  FROM courier_actions GROUP BY 1, 2
), s AS (
  SELECT *, CASE WHEN first_accept <= last_delivery
                 THEN (epoch_us(last_delivery) - epoch_us(first_accept)) // 1000000 END AS seconds
  FROM d WHERE deliveries > 0
)
SELECT date, courier_id, deliveries,
       CAST((seconds * 200 + 3600) // 7200 AS DECIMAL(20,0)) * CAST(0.01 AS DECIMAL(3,2)) AS active_hours,
       CASE WHEN seconds > 0
            THEN CAST((deliveries * 3600 * 200 + seconds) // (2 * seconds) AS DECIMAL(20,0)) * CAST(0.01 AS DECIMAL(3,2))
       END AS deliveries_per_hour
FROM s
