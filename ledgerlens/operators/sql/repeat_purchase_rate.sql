-- Per first-activity cohort: users, buyers (a kept order), and buyers whose second kept order
-- (by creation time; ties at the first time count) came at most 7 / 30 days after the first,
-- with those counts as percentages of buyers rounded half up to 0.01.
WITH kept AS (
  SELECT order_id, any_value(creation_time) AS ordered_at FROM shop_orders
  WHERE order_id IS NOT NULL
    AND order_id NOT IN (SELECT order_id FROM user_actions WHERE action = 'cancel_order' AND order_id IS NOT NULL)
  GROUP BY order_id
), uo AS (
  SELECT DISTINCT a.user_id, a.order_id, k.ordered_at
  FROM user_actions a JOIN kept k ON a.order_id = k.order_id
), ranked AS (
  SELECT user_id, ordered_at, row_number() OVER (PARTITION BY user_id ORDER BY ordered_at, order_id) AS n FROM uo
), per_user AS (
  SELECT user_id, max(ordered_at) FILTER (WHERE n = 1) AS first_at, max(ordered_at) FILTER (WHERE n = 2) AS second_at
  FROM ranked GROUP BY user_id
), cohorts AS (
  SELECT user_id, CAST(min(time) AS DATE) AS cohort_date FROM user_actions GROUP BY user_id
), c AS (
  SELECT cohort_date, count(*) AS users, count(first_at) AS buyers,
         count(*) FILTER (WHERE second_at <= first_at + INTERVAL 7 DAY) AS repeat_7d,
         count(*) FILTER (WHERE second_at <= first_at + INTERVAL 30 DAY) AS repeat_30d
  FROM cohorts LEFT JOIN per_user USING (user_id) GROUP BY cohort_date
)
SELECT cohort_date, users, buyers, repeat_7d, repeat_30d,
       CASE WHEN buyers > 0 THEN CAST((20000 * CAST(repeat_7d AS HUGEINT) + buyers) // (2 * buyers) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) END AS repeat_7d_share,
       CASE WHEN buyers > 0 THEN CAST((20000 * CAST(repeat_30d AS HUGEINT) + buyers) // (2 * buyers) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) END AS repeat_30d_share
FROM c
