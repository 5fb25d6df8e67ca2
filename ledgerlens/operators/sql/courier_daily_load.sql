-- Acceptances and deliveries per courier and day.
SELECT CAST(time AS DATE) AS date, courier_id,
       count(*) FILTER (WHERE action = 'accept_order') AS accepted,
       count(*) FILTER (WHERE action = 'deliver_order') AS delivered,
       count(*) FILTER (WHERE action = 'deliver_order') >= 5 AS bonus
FROM courier_actions GROUP BY 1, 2
