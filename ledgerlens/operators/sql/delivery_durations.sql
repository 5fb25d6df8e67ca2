-- Per delivery day: orders with both events (delivery not before acceptance), and the
-- nearest-rank median and 90th percentile of whole seconds from first acceptance to
-- first delivery, in minutes.
WITH o AS (
  SELECT order_id,
         min(time) FILTER (WHERE action = 'accept_order') AS accepted_at,
         min(time) FILTER (WHERE action = 'deliver_order') AS delivered_at
  FROM courier_actions GROUP BY order_id
), s AS (
  SELECT CAST(delivered_at AS DATE) AS date, (epoch_us(delivered_at) - epoch_us(accepted_at)) // 1000000 AS seconds
  FROM o WHERE accepted_at IS NOT NULL AND delivered_at IS NOT NULL AND delivered_at >= accepted_at
)
SELECT date, count(*) AS deliveries,
       CAST(round(quantile_disc(seconds, 0.5) / 60.0, 2) AS DECIMAL(10,2)) AS median_minutes,
       CAST(round(quantile_disc(seconds, 0.9) / 60.0, 2) AS DECIMAL(10,2)) AS p90_minutes
FROM s GROUP BY date
