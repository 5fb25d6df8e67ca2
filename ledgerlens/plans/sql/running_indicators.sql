-- Running new users, new payers, kept orders and revenue over the dates on which new users appear.
WITH cancelled AS (SELECT DISTINCT order_id FROM user_actions WHERE action = 'cancel_order' AND order_id IS NOT NULL),
kept AS (SELECT order_id, any_value(creation_time) AS creation_time, any_value(product_ids) AS product_ids
         FROM shop_orders WHERE order_id NOT IN (SELECT order_id FROM cancelled) GROUP BY order_id),
nu AS (SELECT first_date AS date, count(*) AS new_users
       FROM (SELECT user_id, CAST(min(time) AS DATE) AS first_date FROM user_actions GROUP BY user_id) GROUP BY 1),
np AS (SELECT first_date AS date, count(*) AS new_payers
       FROM (SELECT user_id, CAST(min(time) AS DATE) AS first_date FROM user_actions
             WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM cancelled) GROUP BY user_id) GROUP BY 1),
o AS (SELECT CAST(creation_time AS DATE) AS date, count(*) AS orders FROM kept GROUP BY 1),
r AS (SELECT u.date, sum(p.price) AS revenue
      FROM (SELECT CAST(creation_time AS DATE) AS date, unnest(product_ids) AS product_id FROM kept) u
      LEFT JOIN products p ON p.product_id = u.product_id GROUP BY u.date)
SELECT nu.date,
    CAST(sum(nu.new_users) OVER w AS BIGINT) AS running_unique_users,
    CAST(sum(coalesce(np.new_payers, 0)) OVER w AS BIGINT) AS running_paying_users,
    CAST(sum(coalesce(o.orders, 0)) OVER w AS BIGINT) AS running_number_of_orders,
    CAST(sum(r.revenue) OVER w AS DECIMAL(38,2)) AS running_revenue
FROM nu LEFT JOIN np USING (date) LEFT JOIN o USING (date) LEFT JOIN r USING (date)
WINDOW w AS (ORDER BY nu.date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
