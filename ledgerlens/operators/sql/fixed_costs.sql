-- The month's fixed daily cost for each day with any courier action.
SELECT d.date, t.fixed_per_day AS fixed_costs
FROM (SELECT DISTINCT CAST(time AS DATE) AS date FROM courier_actions) d
LEFT JOIN tariffs t ON t.month = month(d.date)
