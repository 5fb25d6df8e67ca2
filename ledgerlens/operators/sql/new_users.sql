-- Users first seen on each day.
SELECT first_date AS date, count(*) AS new_users
FROM (SELECT user_id, CAST(min(time) AS DATE) AS first_date FROM user_actions GROUP BY user_id) GROUP BY 1
