-- Cumulative ARPU, ARPPU and AOV on every calendar day, all days counted.
WITH cancelled AS (SELECT DISTINCT order_id FROM user_actions WHERE action = 'cancel_order' AND order_id IS NOT NULL),
kept AS (SELECT order_id, any_value(creation_time) AS creation_time, any_value(product_ids) AS product_ids
         FROM shop_orders WHERE order_id NOT IN (SELECT order_id FROM cancelled) GROUP BY order_id),
nu AS (SELECT first_date AS date, count(*) AS n
       FROM (SELECT user_id, CAST(min(time) AS DATE) AS first_date FROM user_actions GROUP BY user_id) GROUP BY 1),
np AS (SELECT first_date AS date, count(*) AS n
       FROM (SELECT user_id, CAST(min(time) AS DATE) AS first_date FROM user_actions
             WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM cancelled) GROUP BY user_id) GROUP BY 1),
o AS (SELECT CAST(creation_time AS DATE) AS date, count(*) AS n FROM kept GROUP BY 1),
r AS (SELECT u.date, sum(p.price) AS revenue
      FROM (SELECT CAST(creation_time AS DATE) AS date, unnest(product_ids) AS product_id FROM kept) u
      LEFT JOIN products p ON p.product_id = u.product_id GROUP BY u.date),
b AS (SELECT min(d) AS s, max(d) AS e FROM (SELECT CAST(time AS DATE) AS d FROM user_actions
                                           UNION ALL SELECT CAST(creation_time AS DATE) FROM shop_orders)),
cal AS (SELECT CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS date FROM b WHERE s IS NOT NULL),
run AS (SELECT cal.date,
               sum(coalesce(nu.n, 0)) OVER w AS users, sum(coalesce(np.n, 0)) OVER w AS payers,
               sum(coalesce(o.n, 0)) OVER w AS orders, CAST(sum(coalesce(r.revenue, 0)) OVER w * 100 AS HUGEINT) AS rc
        FROM cal LEFT JOIN nu USING (date) LEFT JOIN np USING (date) LEFT JOIN o USING (date) LEFT JOIN r USING (date)
        WINDOW w AS (ORDER BY cal.date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT date,
    CASE WHEN users = 0 THEN NULL
         ELSE CAST(sign(rc) * ((2 * abs(rc) + users) // (2 * users)) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) END AS running_arpu,
    CASE WHEN payers = 0 THEN NULL
         ELSE CAST(sign(rc) * ((2 * abs(rc) + payers) // (2 * payers)) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) END AS running_arppu,
    CASE WHEN orders = 0 THEN NULL
         ELSE CAST(sign(rc) * ((2 * abs(rc) + orders) // (2 * orders)) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) END AS running_aov
FROM run ORDER BY date
