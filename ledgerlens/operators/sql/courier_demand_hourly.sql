-- Orders under way by hour.  The peak is reached when an order is accepted or as the hour begins;
-- orders are counted at each of these moments.
WITH s AS (
  SELECT * FROM (
    SELECT order_id, min(time) FILTER (WHERE action = 'accept_order') AS a, min(time) FILTER (WHERE action = 'deliver_order') AS d
    FROM courier_actions WHERE order_id IS NOT NULL GROUP BY 1)
  WHERE a < d
), h AS (
  SELECT a, d, unnest(generate_series(date_trunc('hour', a), d - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS hour FROM s
), avgs AS (
  SELECT hour, CAST(sum(epoch_us(least(d, hour + INTERVAL 1 HOUR)) - epoch_us(greatest(a, hour))) AS DOUBLE) / 3600000000.0 AS average_orders
  FROM h GROUP BY 1
), m AS (
  SELECT DISTINCT hour, greatest(a, hour) AS moment FROM h
), p AS (
  SELECT m.hour, m.moment, count(*) AS n FROM m JOIN s ON s.a <= m.moment AND s.d > m.moment GROUP BY 1, 2
)
SELECT hour, max(p.n) AS peak_orders, any_value(average_orders) AS average_orders FROM avgs JOIN p USING (hour) GROUP BY 1
